-- Per product and month: list price (most frequent charged price, ties to the higher) and lines per price tier.
WITH r AS (
    SELECT DISTINCT ON (source_file, source_row) product_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, unit_price
    FROM pos_lines
    WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND unit_price IS NOT NULL
),
p AS (SELECT product_id, month, unit_price, count(*) AS n FROM r GROUP BY ALL),
l AS (
    SELECT product_id, month, unit_price AS list_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, month ORDER BY n DESC, unit_price DESC) AS rn FROM p
    ) WHERE rn = 1
),
t AS (
    SELECT p.product_id, p.month, l.list_price, p.n,
           CASE WHEN p.unit_price = l.list_price THEN 'full'
                WHEN abs(1.0 - p.unit_price / l.list_price - 0.10) < 0.005 THEN 'promo_10'
                WHEN abs(1.0 - p.unit_price / l.list_price - 0.15) < 0.005 THEN 'promo_15'
                WHEN abs(1.0 - p.unit_price / l.list_price - 0.50) < 0.005 THEN 'promo_50'
                ELSE 'other' END AS tier
    FROM p JOIN l USING (product_id, month)
)
SELECT product_id, month, first(list_price) AS list_price,
       CAST(coalesce(sum(n) FILTER (WHERE tier = 'full'), 0) AS BIGINT) AS full_lines,
       CAST(coalesce(sum(n) FILTER (WHERE tier = 'promo_10'), 0) AS BIGINT) AS promo_10_lines,
       CAST(coalesce(sum(n) FILTER (WHERE tier = 'promo_15'), 0) AS BIGINT) AS promo_15_lines,
       CAST(coalesce(sum(n) FILTER (WHERE tier = 'promo_50'), 0) AS BIGINT) AS promo_50_lines,
       CAST(coalesce(sum(n) FILTER (WHERE tier = 'other'), 0) AS BIGINT) AS other_lines
FROM t GROUP BY product_id, month
