-- Till lines failing validation, one per file row, with the first broken rule.
SELECT DISTINCT source_file, source_row, transaction_id, reason FROM (
    SELECT source_file, source_row, transaction_id, CASE
        WHEN transaction_date IS NULL THEN 'null_date'
        WHEN transaction_time IS NULL OR NOT regexp_full_match(transaction_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
        WHEN store_id IS NULL THEN 'null_store'
        WHEN product_id IS NULL THEN 'null_product'
        WHEN transaction_qty IS NULL OR transaction_qty < 0 THEN 'bad_qty'
        WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_price'
    END AS reason
    FROM pos_lines
) WHERE reason IS NOT NULL
