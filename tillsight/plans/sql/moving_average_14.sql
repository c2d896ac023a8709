-- Fourteen-row moving average (7 rows back, 6 ahead) of chain daily revenue.
WITH d AS (SELECT transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY transaction_date)
SELECT date, revenue,
       CASE WHEN count(*) OVER w = 14 THEN avg(revenue) OVER w END AS ma_14
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING)
