-- Category shares of revenue, chain-wide (null store) and within each store.
WITH v AS (SELECT store_location, product_category, total_amount FROM {{sales}} s WHERE product_category IS NOT NULL),
chain AS (SELECT CAST(NULL AS VARCHAR) AS store_location, product_category, coalesce(sum(total_amount), 0.0) AS revenue
          FROM v GROUP BY product_category),
per_store AS (SELECT store_location, product_category, coalesce(sum(total_amount), 0.0) AS revenue
              FROM v WHERE store_location IS NOT NULL GROUP BY store_location, product_category),
b AS (SELECT * FROM chain UNION ALL SELECT * FROM per_store)
SELECT store_location, product_category, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY store_location), 0) AS share
FROM b
