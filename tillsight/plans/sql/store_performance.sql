-- Lines, revenue and mean line amount per store name, ranked by revenue.
-- Money totals are compared in exact decimals, so equal totals summed in a different order still tie.
SELECT store_location,
       count(transaction_id) AS transactions,
       coalesce(sum(total_amount), 0.0) AS total_revenue,
       avg(total_amount) AS avg_transaction,
       CAST(row_number() OVER (ORDER BY coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) DESC, store_location) AS INTEGER) AS rank
FROM {{sales}} s
WHERE store_location IS NOT NULL
GROUP BY store_location
