-- Calendar and time-of-day fields of every warehouse sale line.
SELECT transaction_id, transaction_date, transaction_time,
       CASE WHEN regexp_full_match(transaction_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END AS hour,
       dayname(transaction_date) AS day_name,
       monthname(transaction_date) AS month_name,
       CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(day(transaction_date) AS INTEGER) AS day_of_month,
       CAST(isodow(transaction_date) - 1 AS INTEGER) AS weekday_index,
       CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS weekday_number,
       CAST(week(transaction_date) AS INTEGER) AS iso_week,
       coalesce(isodow(transaction_date) >= 6, false) AS is_weekend,
       coalesce(CASE WHEN regexp_full_match(transaction_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                     THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END BETWEEN 7 AND 11, false) AS is_peak
FROM shop_transactions
