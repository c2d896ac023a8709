-- Till lines exported more than two days after the sale, one per file row.
SELECT DISTINCT source_file, source_row, store_id, transaction_date,
       CAST(date_diff('day', transaction_date, CAST(exported_at AS DATE)) AS INTEGER) AS days_late
FROM pos_lines
WHERE transaction_date IS NOT NULL AND date_diff('day', transaction_date, CAST(exported_at AS DATE)) > 2
