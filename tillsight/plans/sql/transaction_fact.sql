-- Distinct rows of the six fact columns of the till exports.
SELECT DISTINCT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, product_id FROM pos_lines
