-- Chain-wide lines, revenue and units per observed sale date.
SELECT transaction_date AS date,
       count(transaction_id) AS num_transactions,
       coalesce(sum(total_amount), 0.0) AS revenue,
       CAST(coalesce(sum(transaction_qty), 0) AS BIGINT) AS items_sold
FROM {{sales}} s
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
