-- Thirty equal-width bins of the unit price over sales rows.
WITH v AS (SELECT unit_price AS x FROM {{sales}} s WHERE unit_price IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
w AS (SELECT lo, (hi - lo) / 30 AS width FROM b),
g AS (SELECT x, lo, width, least(greatest(CAST(floor((x - lo) / width) AS BIGINT), 0), 29) AS g0 FROM v, w),
d AS (SELECT x, lo, width, CASE WHEN x < lo + g0 * width THEN g0 - 1 ELSE g0 END AS g1 FROM g),
u AS (SELECT CASE WHEN g1 < 29 AND x >= lo + (g1 + 1) * width THEN g1 + 1 ELSE g1 END AS bin FROM d),
c AS (SELECT bin, count(*) AS n FROM u GROUP BY bin)
SELECT CAST(r.i AS INTEGER) AS bin, w.lo + r.i * w.width AS lower, w.lo + (r.i + 1) * w.width AS upper,
       coalesce(c.n, 0) AS count
FROM range(30) r(i) CROSS JOIN w LEFT JOIN c ON c.bin = r.i
