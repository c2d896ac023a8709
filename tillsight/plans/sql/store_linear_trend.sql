-- Revenue trend of every store separately.
WITH d AS (SELECT store_location, transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY store_location, transaction_date),
x AS (SELECT store_location, revenue,
             date_diff('day', min(date) OVER (PARTITION BY store_location), date) AS day_number FROM d),
f AS (SELECT store_location, count(*) AS days,
             CASE WHEN var_pop(day_number) > 0 THEN covar_pop(revenue, day_number) / var_pop(day_number) END AS slope,
             avg(revenue) AS mean_daily_revenue, avg(day_number) AS mx
      FROM x GROUP BY store_location)
SELECT store_location, days, slope, mean_daily_revenue - slope * mx AS intercept, mean_daily_revenue,
       slope / nullif(mean_daily_revenue, 0) * 100 AS slope_pct, slope * 30 AS change_30d,
       CASE WHEN slope > 0 THEN 'growing' WHEN slope IS NOT NULL THEN 'declining' END AS direction
FROM f
