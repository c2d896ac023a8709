-- Store ids with several names and product ids with several menu names.
SELECT 'store' AS kind, store_id AS id, count(DISTINCT store_location) AS variants
FROM pos_lines WHERE store_id IS NOT NULL AND store_location IS NOT NULL
GROUP BY store_id HAVING count(DISTINCT store_location) > 1
UNION ALL
SELECT 'product', product_id, count(DISTINCT product_detail)
FROM pos_lines WHERE product_id IS NOT NULL AND product_detail IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT product_detail) > 1
