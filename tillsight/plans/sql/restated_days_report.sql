WITH w AS (
    SELECT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, product_id
    FROM pos_lines WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY exported_at DESC, source_file DESC, source_row DESC) = 1
),
replaced AS (SELECT * FROM shop_transactions WHERE transaction_id IN (SELECT transaction_id FROM w)),
merged AS (
    SELECT * FROM shop_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM w)
    UNION ALL SELECT * FROM w
),
changes AS (
    SELECT store_id, transaction_date, 1 AS gone, 0 AS come FROM (SELECT * FROM replaced EXCEPT ALL SELECT * FROM w)
    UNION ALL
    SELECT store_id, transaction_date, 0, 1 FROM (SELECT * FROM w EXCEPT ALL SELECT * FROM replaced)
),
days AS (
    SELECT store_id, transaction_date, sum(gone) AS lines_removed, sum(come) AS lines_added
    FROM changes
    WHERE store_id IS NOT NULL AND transaction_date <= (SELECT max(transaction_date) FROM shop_transactions)
    GROUP BY ALL
),
prices AS (
    SELECT product_id, unit_price FROM shop_products
    UNION ALL
    SELECT product_id, avg(unit_price) FROM pos_lines
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
    GROUP BY product_id
),
old_days AS (
    SELECT store_id, transaction_date, sum(transaction_qty * unit_price) AS revenue
    FROM shop_transactions LEFT JOIN prices USING (product_id) GROUP BY ALL
),
new_days AS (
    SELECT store_id, transaction_date, sum(transaction_qty * unit_price) AS revenue
    FROM merged LEFT JOIN prices USING (product_id) GROUP BY ALL
)
SELECT d.store_id, d.transaction_date, d.lines_removed::BIGINT AS lines_removed, d.lines_added::BIGINT AS lines_added,
    coalesce(o.revenue, 0) AS old_revenue, coalesce(n.revenue, 0) AS new_revenue, coalesce(n.revenue, 0) - coalesce(o.revenue, 0) AS revenue_change
FROM days d
LEFT JOIN old_days o USING (store_id, transaction_date)
LEFT JOIN new_days n USING (store_id, transaction_date)
