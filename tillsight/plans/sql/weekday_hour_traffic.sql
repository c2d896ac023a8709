-- Lines and revenue per weekday and hour, and lines per day of that weekday.
WITH s AS (SELECT * FROM {{sales}} x WHERE transaction_date IS NOT NULL),
days AS (SELECT isodow(transaction_date) - 1 AS weekday_index, count(DISTINCT transaction_date) AS n FROM s GROUP BY 1),
c AS (SELECT isodow(transaction_date) - 1 AS weekday_index, hour, count(*) AS lines,
             coalesce(sum(total_amount), 0.0) AS revenue
      FROM s WHERE hour IS NOT NULL GROUP BY 1, 2)
SELECT CAST(c.weekday_index AS INTEGER) AS weekday_index, c.hour, c.lines, c.revenue, c.lines / days.n AS avg_lines_per_day
FROM c JOIN days USING (weekday_index)
