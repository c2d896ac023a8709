-- Chain daily revenue labelled train or test, the last ceil(0.2 n) rows held out.
WITH d AS (SELECT transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY transaction_date),
r AS (SELECT date, revenue, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS n FROM d)
SELECT date, revenue, CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
