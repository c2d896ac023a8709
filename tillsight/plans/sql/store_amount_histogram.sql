-- Thirty equal-width line-amount bins per store, over the store's own range.
WITH v AS (SELECT store_location, total_amount AS x FROM {{sales}} s
           WHERE store_location IS NOT NULL AND total_amount IS NOT NULL),
b0 AS (SELECT store_location, min(x) AS lo0, max(x) AS hi0, avg(x) AS store_mean FROM v GROUP BY store_location),
w AS (SELECT store_location, store_mean,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 30 AS width
      FROM b0),
g AS (SELECT v.store_location, x, lo, width, least(greatest(CAST(floor((x - lo) / width) AS BIGINT), 0), 29) AS g0
      FROM v JOIN w USING (store_location)),
d AS (SELECT store_location, x, lo, width, CASE WHEN x < lo + g0 * width THEN g0 - 1 ELSE g0 END AS g1 FROM g),
u AS (SELECT store_location, CASE WHEN g1 < 29 AND x >= lo + (g1 + 1) * width THEN g1 + 1 ELSE g1 END AS bin FROM d),
c AS (SELECT store_location, bin, count(*) AS n FROM u GROUP BY store_location, bin)
SELECT w.store_location, CAST(r.i AS INTEGER) AS bin, w.lo + r.i * w.width AS lower,
       w.lo + (r.i + 1) * w.width AS upper, coalesce(c.n, 0) AS lines, w.store_mean
FROM w CROSS JOIN range(30) r(i)
LEFT JOIN c ON c.store_location = w.store_location AND c.bin = r.i
