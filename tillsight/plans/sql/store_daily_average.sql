-- Trading days and mean daily revenue per store, ranked by the mean.
-- Money totals are compared to 10 significant digits, so equal totals summed in a different order still tie.
WITH sd AS (SELECT store_location, transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY store_location, transaction_date)
SELECT store_location, count(*) AS trading_days, avg(revenue) AS avg_daily_revenue,
       CAST(row_number() OVER (ORDER BY (CASE WHEN (avg(revenue)) = 0 THEN 0.0 ELSE round(avg(revenue), 9 - CAST(floor(log10(abs(avg(revenue)))) AS INTEGER)) END) DESC, store_location) AS INTEGER) AS rank
FROM sd GROUP BY store_location
