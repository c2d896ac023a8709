-- Charged revenue per store and sale date over distinct file rows.
SELECT store_id, transaction_date, count(*) AS lines,
       CAST(coalesce(sum(transaction_qty), 0) AS BIGINT) AS items_sold,
       coalesce(sum(CAST(transaction_qty AS DOUBLE) * unit_price), 0.0) AS revenue
FROM (SELECT DISTINCT * FROM pos_lines)
WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY store_id, transaction_date
