-- Count, mean, median, std, min and max of the line amount per store.
SELECT store_location, count(total_amount) AS count, avg(total_amount) AS mean,
       quantile_cont(total_amount, 0.5) AS median, stddev_samp(total_amount) AS std,
       min(total_amount) AS min, max(total_amount) AS max
FROM {{sales}} s WHERE store_location IS NOT NULL GROUP BY store_location
