-- Summary statistics of quantity, price, amount and daily revenue.
WITH s AS {{sales}},
daily AS (SELECT transaction_date, coalesce(sum(total_amount), 0.0) AS revenue FROM s WHERE transaction_date IS NOT NULL GROUP BY transaction_date)
SELECT 'transaction_qty' AS measure, count(CAST(transaction_qty AS DOUBLE)) AS count, avg(CAST(transaction_qty AS DOUBLE)) AS mean, stddev_samp(CAST(transaction_qty AS DOUBLE)) AS std,
       min(CAST(transaction_qty AS DOUBLE)) AS min, quantile_cont(CAST(transaction_qty AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(transaction_qty AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(transaction_qty AS DOUBLE), 0.75) AS q75, max(CAST(transaction_qty AS DOUBLE)) AS max
FROM s
UNION ALL
SELECT 'unit_price' AS measure, count(unit_price) AS count, avg(unit_price) AS mean, stddev_samp(unit_price) AS std,
       min(unit_price) AS min, quantile_cont(unit_price, 0.25) AS q25, quantile_cont(unit_price, 0.5) AS median,
       quantile_cont(unit_price, 0.75) AS q75, max(unit_price) AS max
FROM s
UNION ALL
SELECT 'total_amount' AS measure, count(total_amount) AS count, avg(total_amount) AS mean, stddev_samp(total_amount) AS std,
       min(total_amount) AS min, quantile_cont(total_amount, 0.25) AS q25, quantile_cont(total_amount, 0.5) AS median,
       quantile_cont(total_amount, 0.75) AS q75, max(total_amount) AS max
FROM s
UNION ALL
SELECT 'daily_revenue' AS measure, count(revenue) AS count, avg(revenue) AS mean, stddev_samp(revenue) AS std,
       min(revenue) AS min, quantile_cont(revenue, 0.25) AS q25, quantile_cont(revenue, 0.5) AS median,
       quantile_cont(revenue, 0.75) AS q75, max(revenue) AS max
FROM daily
