-- The ten menu items with the highest revenue.
-- Money totals are compared in exact decimals, so equal totals summed in a different order still tie.
WITH p AS (SELECT product_detail, sum(total_amount) AS revenue, sum(CAST(total_amount AS DECIMAL(38, 6))) AS exact FROM {{sales}} s
           WHERE product_detail IS NOT NULL GROUP BY product_detail)
SELECT CAST(rank AS INTEGER) AS rank, product_detail, revenue FROM (
    SELECT row_number() OVER (ORDER BY exact DESC NULLS LAST, product_detail) AS rank, product_detail, revenue FROM p
) WHERE rank <= 10
