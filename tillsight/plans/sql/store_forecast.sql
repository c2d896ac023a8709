-- Naive seven-day forecast per store: mean daily revenue times seven.
WITH d AS (SELECT store_location, transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY store_location, transaction_date)
SELECT store_location, avg(revenue) AS avg_daily_revenue, avg(revenue) * 7 AS forecast_7d
FROM d GROUP BY store_location
