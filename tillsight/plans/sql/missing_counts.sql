-- Missing values per column of the till exports, columns with any.
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM (
SELECT 'transaction_id' AS column_name, count(*) - count(transaction_id) AS missing FROM pos_lines
UNION ALL SELECT 'transaction_date' AS column_name, count(*) - count(transaction_date) AS missing FROM pos_lines
UNION ALL SELECT 'transaction_time' AS column_name, count(*) - count(transaction_time) AS missing FROM pos_lines
UNION ALL SELECT 'transaction_qty' AS column_name, count(*) - count(transaction_qty) AS missing FROM pos_lines
UNION ALL SELECT 'store_id' AS column_name, count(*) - count(store_id) AS missing FROM pos_lines
UNION ALL SELECT 'store_location' AS column_name, count(*) - count(store_location) AS missing FROM pos_lines
UNION ALL SELECT 'product_id' AS column_name, count(*) - count(product_id) AS missing FROM pos_lines
UNION ALL SELECT 'unit_price' AS column_name, count(*) - count(unit_price) + count_if(isnan(unit_price)) AS missing FROM pos_lines
UNION ALL SELECT 'product_category' AS column_name, count(*) - count(product_category) AS missing FROM pos_lines
UNION ALL SELECT 'product_type' AS column_name, count(*) - count(product_type) AS missing FROM pos_lines
UNION ALL SELECT 'product_detail' AS column_name, count(*) - count(product_detail) AS missing FROM pos_lines
UNION ALL SELECT 'source_file' AS column_name, count(*) - count(source_file) AS missing FROM pos_lines
UNION ALL SELECT 'source_row' AS column_name, count(*) - count(source_row) AS missing FROM pos_lines
UNION ALL SELECT 'exported_at' AS column_name, count(*) - count(exported_at) AS missing FROM pos_lines
) WHERE missing > 0
