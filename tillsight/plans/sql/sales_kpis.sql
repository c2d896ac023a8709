-- Total, mean, median, sample standard deviation, min and max of the line amount.
SELECT sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_amount,
       quantile_cont(total_amount, 0.5) AS median_amount,
       stddev_samp(total_amount) AS std_amount,
       min(total_amount) AS min_amount,
       max(total_amount) AS max_amount
FROM {{sales}} s
