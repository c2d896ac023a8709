-- Sales rows beyond the first per line id, after the star join.
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT transaction_id, count(*) AS n FROM {{sales}} s GROUP BY transaction_id)
