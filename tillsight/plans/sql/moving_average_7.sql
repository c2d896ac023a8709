-- Centred seven-row moving average of chain daily revenue.
WITH d AS (SELECT transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY transaction_date)
SELECT date, revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS ma_7
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
