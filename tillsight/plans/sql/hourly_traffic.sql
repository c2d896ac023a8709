-- Lines per hour of day, with the busiest hour flagged (ties to the lower hour).
WITH h AS (SELECT hour, count(transaction_id) AS transactions FROM {{sales}} s WHERE hour IS NOT NULL GROUP BY hour)
SELECT hour, transactions, row_number() OVER (ORDER BY transactions DESC, hour) = 1 AS is_peak_hour FROM h
