-- The busiest hour of each store (ties to the lower hour).
WITH c AS (SELECT store_location, hour, count(*) AS lines FROM {{sales}} s
           WHERE hour IS NOT NULL AND store_location IS NOT NULL GROUP BY store_location, hour)
SELECT store_location, hour AS peak_hour, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY store_location ORDER BY lines DESC, hour) AS rn FROM c
) WHERE rn = 1
