-- One-row record of loading the till exports into the star.
SELECT count(*) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT store_id, store_location FROM pos_lines)) AS stores,
       (SELECT count(DISTINCT product_id) FROM pos_lines) AS products,
       (SELECT count(*) FROM (SELECT DISTINCT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, product_id FROM pos_lines)) AS transactions,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST((count(*) - count(transaction_id)) + (count(*) - count(transaction_date)) + (count(*) - count(transaction_time)) + (count(*) - count(transaction_qty)) + (count(*) - count(store_id)) + (count(*) - count(store_location)) + (count(*) - count(product_id)) + (count(*) - count(unit_price)) + (count(*) - count(product_category)) + (count(*) - count(product_type)) + (count(*) - count(product_detail)) + (count(*) - count(source_file)) + (count(*) - count(source_row)) + (count(*) - count(exported_at)) AS BIGINT) AS missing_values
FROM pos_lines
