-- Share of each store's lines and revenue in the 07:00-11:59 peak.
WITH v AS (SELECT store_location, total_amount, coalesce(hour BETWEEN 7 AND 11, false) AS peak
           FROM {{sales}} s WHERE store_location IS NOT NULL),
a AS (SELECT store_location, count(*) AS lines, count_if(peak) AS peak_lines,
             coalesce(sum(CASE WHEN peak THEN total_amount END), 0.0) AS peak_revenue,
             coalesce(sum(total_amount), 0.0) AS revenue
      FROM v GROUP BY store_location)
SELECT store_location, lines, CAST(peak_lines AS BIGINT) AS peak_lines, peak_lines / lines AS line_share,
       peak_revenue, peak_revenue / nullif(revenue, 0) AS revenue_share
FROM a
