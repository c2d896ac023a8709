-- Row counts of the three warehouse tables.
SELECT 'stores' AS table_name, count(*) AS row_count FROM shop_stores
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'transactions', count(*) FROM shop_transactions
