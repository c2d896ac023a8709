-- First and last warehouse sale date and the days between them.
SELECT min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS INTEGER) AS span_days
FROM shop_transactions
