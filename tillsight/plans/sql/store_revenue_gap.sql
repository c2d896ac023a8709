-- Best and worst store by revenue and the relative gap.
-- Money totals are compared in exact decimals, so equal totals summed in a different order still tie.
WITH r AS (SELECT store_location, coalesce(sum(total_amount), 0.0) AS revenue, coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) AS exact FROM {{sales}} s
           WHERE store_location IS NOT NULL GROUP BY store_location),
best AS (SELECT store_location, revenue FROM r ORDER BY exact DESC, store_location LIMIT 1),
worst AS (SELECT store_location, revenue FROM r ORDER BY exact, store_location DESC LIMIT 1)
SELECT best.store_location AS best_store, best.revenue AS best_revenue,
       worst.store_location AS worst_store, worst.revenue AS worst_revenue,
       (best.revenue - worst.revenue) / nullif(worst.revenue, 0) * 100 AS gap_pct
FROM best, worst
