-- Each distinct file row of the till exports with its fact columns.
SELECT DISTINCT source_file, source_row, transaction_id, transaction_date, transaction_time, transaction_qty, store_id, product_id FROM pos_lines
