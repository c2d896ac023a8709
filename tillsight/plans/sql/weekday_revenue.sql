-- Revenue, mean line amount and lines per weekday; absent weekdays null.
WITH a AS (
    SELECT isodow(transaction_date) - 1 AS day_index, sum(total_amount) AS total_revenue,
           avg(total_amount) AS avg_amount, count(*) AS transactions
    FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT CAST(d.i AS INTEGER) AS day_index, d.name AS day_name, a.total_revenue, a.avg_amount, a.transactions
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) d(i, name) LEFT JOIN a ON a.day_index = d.i
