-- Lines and revenue per product category, ranked by revenue.
-- Money totals are compared in exact decimals, so equal totals summed in a different order still tie.
SELECT product_category,
       count(transaction_id) AS transactions,
       coalesce(sum(total_amount), 0.0) AS total_revenue,
       CAST(row_number() OVER (ORDER BY coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) DESC, product_category) AS INTEGER) AS rank
FROM {{sales}} s
WHERE product_category IS NOT NULL
GROUP BY product_category
