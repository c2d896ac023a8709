-- Numeric calendar features of each day of the chain revenue series.
WITH d AS (SELECT transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY transaction_date)
SELECT date, revenue,
       CAST(date_diff('day', min(date) OVER (), date) AS INTEGER) AS day_number,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(week(date) AS INTEGER) AS week_number,
       CAST(month(date) AS INTEGER) AS month
FROM d
