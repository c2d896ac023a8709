-- One row of chain sales headline figures.
-- Money totals are compared in exact decimals, so equal totals summed in a different order still tie.
WITH s AS {{sales}},
st AS (SELECT store_location AS k, coalesce(sum(total_amount), 0.0) AS revenue, coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) AS exact FROM s WHERE store_location IS NOT NULL GROUP BY 1),
ca AS (SELECT product_category AS k, coalesce(sum(total_amount), 0.0) AS revenue, coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) AS exact FROM s WHERE product_category IS NOT NULL GROUP BY 1),
pr AS (SELECT product_detail AS k, coalesce(sum(total_amount), 0.0) AS revenue, coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) AS exact FROM s WHERE product_detail IS NOT NULL GROUP BY 1),
hr AS (SELECT hour AS k, count(*) AS lines FROM s WHERE hour IS NOT NULL GROUP BY 1),
wd AS (SELECT isodow(transaction_date) - 1 AS k, coalesce(sum(total_amount), 0.0) AS revenue, coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) AS exact FROM s WHERE transaction_date IS NOT NULL GROUP BY 1),
dy AS (SELECT transaction_date AS k, coalesce(sum(total_amount), 0.0) AS revenue, coalesce(sum(CAST(total_amount AS DECIMAL(38, 6))), 0) AS exact FROM s WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT
    (SELECT sum(total_amount) FROM s) AS total_revenue,
    (SELECT avg(total_amount) FROM s) AS avg_amount,
    (SELECT quantile_cont(total_amount, 0.5) FROM s) AS median_amount,
    (SELECT k FROM st ORDER BY exact DESC, k LIMIT 1) AS best_store,
    (SELECT revenue FROM st ORDER BY exact DESC, k LIMIT 1) AS best_store_revenue,
    (SELECT k FROM st ORDER BY exact, k DESC LIMIT 1) AS worst_store,
    (SELECT revenue FROM st ORDER BY exact, k DESC LIMIT 1) AS worst_store_revenue,
    (SELECT k FROM ca ORDER BY exact DESC, k LIMIT 1) AS top_category,
    (SELECT revenue FROM ca ORDER BY exact DESC, k LIMIT 1) AS top_category_revenue,
    (SELECT list_slice(list(k ORDER BY exact DESC, k), 1, 3) FROM pr) AS top_products,
    (SELECT k FROM hr ORDER BY lines DESC, k LIMIT 1) AS peak_hour,
    (SELECT lines FROM hr ORDER BY lines DESC, k LIMIT 1) AS peak_hour_lines,
    (SELECT ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][k + 1] FROM wd ORDER BY exact DESC, k LIMIT 1) AS busiest_weekday,
    (SELECT revenue FROM wd ORDER BY exact DESC, k LIMIT 1) AS busiest_weekday_revenue,
    (SELECT avg(revenue) FROM dy) AS avg_daily_revenue
