-- Line counts for every store and category pair, absent pairs 0.
WITH v AS (SELECT store_location, product_category FROM {{sales}} s
           WHERE store_location IS NOT NULL AND product_category IS NOT NULL),
c AS (SELECT store_location, product_category, count(*) AS lines FROM v GROUP BY ALL)
SELECT st.store_location, ca.product_category, coalesce(c.lines, 0) AS lines
FROM (SELECT DISTINCT store_location FROM v) st
CROSS JOIN (SELECT DISTINCT product_category FROM v) ca
LEFT JOIN c ON c.store_location = st.store_location AND c.product_category = ca.product_category
