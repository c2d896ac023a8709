-- Chain revenue trend summary.
WITH d AS (SELECT transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY transaction_date),
x AS (SELECT revenue, date_diff('day', min(date) OVER (), date) AS day_number FROM d),
f AS (SELECT CASE WHEN var_pop(day_number) > 0 THEN covar_pop(revenue, day_number) / var_pop(day_number) END AS slope,
             avg(revenue) AS mean_daily_revenue FROM x)
SELECT slope, mean_daily_revenue, slope / nullif(mean_daily_revenue, 0) * 100 AS slope_pct,
       slope * 30 AS change_30d, slope * 180 AS change_180d,
       CASE WHEN slope > 0 THEN 'growing' WHEN slope IS NOT NULL THEN 'declining' END AS direction
FROM f
