-- Weekly revenue, lines and units per store, with the previous calendar week's revenue.
WITH w AS (
    SELECT store_location, CAST(transaction_date - CAST(isodow(transaction_date) - 1 AS INTEGER) AS DATE) AS week_start,
           coalesce(sum(total_amount), 0.0) AS revenue, count(*) AS lines,
           CAST(coalesce(sum(transaction_qty), 0) AS BIGINT) AS items_sold
    FROM {{sales}} s
    WHERE transaction_date IS NOT NULL AND store_location IS NOT NULL
    GROUP BY ALL
)
SELECT w.store_location, w.week_start, w.lines, w.items_sold, w.revenue, p.revenue AS prev_revenue,
       (w.revenue - p.revenue) / nullif(p.revenue, 0) * 100 AS change_pct
FROM w LEFT JOIN w p ON p.store_location = w.store_location AND p.week_start = CAST(w.week_start - 7 AS DATE)
