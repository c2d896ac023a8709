-- Lines, units and revenue per product and day (stores not joined).
SELECT t.product_id, t.transaction_date AS date, count(*) AS lines,
       CAST(coalesce(sum(t.transaction_qty), 0) AS BIGINT) AS items_sold,
       coalesce(sum(CAST(t.transaction_qty AS DOUBLE) * p.unit_price), 0.0) AS revenue
FROM shop_transactions t JOIN shop_products p ON t.product_id = p.product_id
WHERE t.transaction_date IS NOT NULL
GROUP BY t.product_id, t.transaction_date
