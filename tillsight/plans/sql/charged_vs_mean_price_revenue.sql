-- Revenue at charged prices against revenue rebuilt from the mean price, per product.
WITH mp AS (SELECT product_id, avg(unit_price) AS mean_price FROM pos_lines WHERE product_id IS NOT NULL GROUP BY product_id),
charged AS (SELECT product_id, coalesce(sum(CAST(transaction_qty AS DOUBLE) * unit_price), 0.0) AS charged_revenue
            FROM (SELECT DISTINCT * FROM pos_lines) WHERE product_id IS NOT NULL GROUP BY product_id),
rebuilt AS (SELECT f.product_id, coalesce(sum(CAST(f.transaction_qty AS DOUBLE) * mp.mean_price), 0.0) AS rebuilt_revenue
            FROM (SELECT DISTINCT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, product_id FROM pos_lines) f JOIN mp USING (product_id) GROUP BY f.product_id)
SELECT product_id, coalesce(charged_revenue, 0.0) AS charged_revenue, coalesce(rebuilt_revenue, 0.0) AS rebuilt_revenue,
       coalesce(rebuilt_revenue, 0.0) - coalesce(charged_revenue, 0.0) AS difference
FROM charged FULL JOIN rebuilt USING (product_id)
