-- Enriched sales rows: the warehouse fact joined to stores and products.
SELECT
    t.transaction_id, t.transaction_date, t.transaction_time, t.transaction_qty,
    t.store_id, s.store_location, t.product_id,
    p.product_category, p.product_type, p.product_detail, p.unit_price,
    CAST(t.transaction_qty AS DOUBLE) * p.unit_price AS total_amount,
    CASE WHEN regexp_full_match(t.transaction_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN CAST(split_part(t.transaction_time, ':', 1) AS INTEGER) END AS hour,
    dayname(t.transaction_date) AS day_name
FROM shop_transactions t
JOIN shop_stores s ON t.store_id = s.store_id
JOIN shop_products p ON t.product_id = p.product_id
