-- Monthly revenue and units per store and category, with month-over-month change.
WITH m AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, store_location, product_category,
           coalesce(sum(total_amount), 0.0) AS revenue, CAST(coalesce(sum(transaction_qty), 0) AS BIGINT) AS items_sold
    FROM {{sales}} s
    WHERE transaction_date IS NOT NULL AND store_location IS NOT NULL AND product_category IS NOT NULL
    GROUP BY ALL
)
SELECT m.month, m.store_location, m.product_category, m.revenue, m.items_sold, p.revenue AS prev_revenue,
       (m.revenue - p.revenue) / nullif(p.revenue, 0) * 100 AS change_pct
FROM m LEFT JOIN m p
  ON p.store_location = m.store_location AND p.product_category = m.product_category
 AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
