-- Mean daily revenue and the best and worst dates (ties to the earliest).
-- Money totals are compared to 10 significant digits, so equal totals summed in a different order still tie.
WITH daily AS (
    SELECT transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
    FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY transaction_date
)
SELECT (SELECT avg(revenue) FROM daily) AS avg_daily_revenue,
       (SELECT date FROM daily ORDER BY (CASE WHEN (revenue) = 0 THEN 0.0 ELSE round(revenue, 9 - CAST(floor(log10(abs(revenue))) AS INTEGER)) END) DESC, date LIMIT 1) AS best_date,
       (SELECT max(revenue) FROM daily) AS best_revenue,
       (SELECT date FROM daily ORDER BY (CASE WHEN (revenue) = 0 THEN 0.0 ELSE round(revenue, 9 - CAST(floor(log10(abs(revenue))) AS INTEGER)) END), date LIMIT 1) AS worst_date,
       (SELECT min(revenue) FROM daily) AS worst_revenue
