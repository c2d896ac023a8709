-- Revenue of each store on each day it traded.
SELECT store_location, transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
FROM {{sales}} s WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY store_location, transaction_date
