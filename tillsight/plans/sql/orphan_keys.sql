-- Warehouse sale lines whose store or product is missing from its dimension.
SELECT transaction_id, 'store' AS missing_key, store_id AS key_value FROM shop_transactions t
WHERE NOT EXISTS (SELECT 1 FROM shop_stores s WHERE s.store_id = t.store_id)
UNION ALL
SELECT transaction_id, 'product', product_id FROM shop_transactions t
WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = t.product_id)
