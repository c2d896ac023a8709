-- Centred seven-row moving average of each store's daily revenue.
WITH d AS (SELECT store_location, transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY store_location, transaction_date)
SELECT store_location, date, revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS ma_7
FROM d WINDOW w AS (PARTITION BY store_location ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
