-- Row counts of the star built from the till exports.
SELECT 'stores' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT store_id, store_location FROM pos_lines)
UNION ALL SELECT 'products', count(DISTINCT product_id) FROM pos_lines
UNION ALL SELECT 'transactions', count(*) FROM (SELECT DISTINCT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, product_id FROM pos_lines)
