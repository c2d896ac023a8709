-- Row and column counts of each input table.
SELECT 'shop_products' AS table_name, (SELECT count(*) FROM shop_products) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_products') AS INTEGER) AS column_count
UNION ALL SELECT 'shop_stores', (SELECT count(*) FROM shop_stores),
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_stores') AS INTEGER)
UNION ALL SELECT 'shop_transactions', (SELECT count(*) FROM shop_transactions),
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_transactions') AS INTEGER)
UNION ALL SELECT 'pos_lines', (SELECT count(*) FROM pos_lines),
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'pos_lines') AS INTEGER)
