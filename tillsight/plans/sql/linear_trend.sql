-- Least-squares line of chain daily revenue on days since the first date.
WITH d AS (SELECT transaction_date AS date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM {{sales}} s WHERE transaction_date IS NOT NULL GROUP BY transaction_date),
x AS (SELECT date, revenue, CAST(date_diff('day', min(date) OVER (), date) AS INTEGER) AS day_number FROM d),
f AS (SELECT CASE WHEN var_pop(day_number) > 0 THEN covar_pop(revenue, day_number) / var_pop(day_number) END AS slope,
             avg(revenue) AS my, avg(day_number) AS mx FROM x)
SELECT date, day_number, revenue, (my - slope * mx) + slope * day_number AS fitted, slope, my - slope * mx AS intercept
FROM x, f
