-- Pearson correlation of every ordered pair, pairwise-complete rows.
WITH s AS {{sales}}
SELECT 'transaction_qty' AS x, 'transaction_qty' AS y, (SELECT CASE WHEN regr_count(CAST(transaction_qty AS DOUBLE), CAST(transaction_qty AS DOUBLE)) >= 2 AND regr_sxx(CAST(transaction_qty AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 AND regr_syy(CAST(transaction_qty AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 THEN 1.0 END FROM s) AS correlation
UNION ALL
SELECT 'transaction_qty' AS x, 'unit_price' AS y, (SELECT CASE WHEN regr_count(unit_price, CAST(transaction_qty AS DOUBLE)) >= 2 AND regr_sxx(unit_price, CAST(transaction_qty AS DOUBLE)) > 0 AND regr_syy(unit_price, CAST(transaction_qty AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(unit_price, CAST(transaction_qty AS DOUBLE)) / sqrt(regr_sxx(unit_price, CAST(transaction_qty AS DOUBLE)) * regr_syy(unit_price, CAST(transaction_qty AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'transaction_qty' AS x, 'total_amount' AS y, (SELECT CASE WHEN regr_count(total_amount, CAST(transaction_qty AS DOUBLE)) >= 2 AND regr_sxx(total_amount, CAST(transaction_qty AS DOUBLE)) > 0 AND regr_syy(total_amount, CAST(transaction_qty AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(total_amount, CAST(transaction_qty AS DOUBLE)) / sqrt(regr_sxx(total_amount, CAST(transaction_qty AS DOUBLE)) * regr_syy(total_amount, CAST(transaction_qty AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'transaction_qty' AS x, 'hour' AS y, (SELECT CASE WHEN regr_count(CAST(hour AS DOUBLE), CAST(transaction_qty AS DOUBLE)) >= 2 AND regr_sxx(CAST(hour AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 AND regr_syy(CAST(hour AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(hour AS DOUBLE), CAST(transaction_qty AS DOUBLE)) / sqrt(regr_sxx(CAST(hour AS DOUBLE), CAST(transaction_qty AS DOUBLE)) * regr_syy(CAST(hour AS DOUBLE), CAST(transaction_qty AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'transaction_qty' AS x, 'month' AS y, (SELECT CASE WHEN regr_count(CAST(month(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) >= 2 AND regr_sxx(CAST(month(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 AND regr_syy(CAST(month(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(month(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) / sqrt(regr_sxx(CAST(month(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) * regr_syy(CAST(month(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'transaction_qty' AS x, 'day' AS y, (SELECT CASE WHEN regr_count(CAST(day(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) >= 2 AND regr_sxx(CAST(day(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 AND regr_syy(CAST(day(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(day(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) / sqrt(regr_sxx(CAST(day(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE)) * regr_syy(CAST(day(transaction_date) AS DOUBLE), CAST(transaction_qty AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'unit_price' AS x, 'transaction_qty' AS y, (SELECT CASE WHEN regr_count(CAST(transaction_qty AS DOUBLE), unit_price) >= 2 AND regr_sxx(CAST(transaction_qty AS DOUBLE), unit_price) > 0 AND regr_syy(CAST(transaction_qty AS DOUBLE), unit_price) > 0 THEN greatest(least(regr_sxy(CAST(transaction_qty AS DOUBLE), unit_price) / sqrt(regr_sxx(CAST(transaction_qty AS DOUBLE), unit_price) * regr_syy(CAST(transaction_qty AS DOUBLE), unit_price)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'unit_price' AS x, 'unit_price' AS y, (SELECT CASE WHEN regr_count(unit_price, unit_price) >= 2 AND regr_sxx(unit_price, unit_price) > 0 AND regr_syy(unit_price, unit_price) > 0 THEN 1.0 END FROM s) AS correlation
UNION ALL
SELECT 'unit_price' AS x, 'total_amount' AS y, (SELECT CASE WHEN regr_count(total_amount, unit_price) >= 2 AND regr_sxx(total_amount, unit_price) > 0 AND regr_syy(total_amount, unit_price) > 0 THEN greatest(least(regr_sxy(total_amount, unit_price) / sqrt(regr_sxx(total_amount, unit_price) * regr_syy(total_amount, unit_price)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'unit_price' AS x, 'hour' AS y, (SELECT CASE WHEN regr_count(CAST(hour AS DOUBLE), unit_price) >= 2 AND regr_sxx(CAST(hour AS DOUBLE), unit_price) > 0 AND regr_syy(CAST(hour AS DOUBLE), unit_price) > 0 THEN greatest(least(regr_sxy(CAST(hour AS DOUBLE), unit_price) / sqrt(regr_sxx(CAST(hour AS DOUBLE), unit_price) * regr_syy(CAST(hour AS DOUBLE), unit_price)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'unit_price' AS x, 'month' AS y, (SELECT CASE WHEN regr_count(CAST(month(transaction_date) AS DOUBLE), unit_price) >= 2 AND regr_sxx(CAST(month(transaction_date) AS DOUBLE), unit_price) > 0 AND regr_syy(CAST(month(transaction_date) AS DOUBLE), unit_price) > 0 THEN greatest(least(regr_sxy(CAST(month(transaction_date) AS DOUBLE), unit_price) / sqrt(regr_sxx(CAST(month(transaction_date) AS DOUBLE), unit_price) * regr_syy(CAST(month(transaction_date) AS DOUBLE), unit_price)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'unit_price' AS x, 'day' AS y, (SELECT CASE WHEN regr_count(CAST(day(transaction_date) AS DOUBLE), unit_price) >= 2 AND regr_sxx(CAST(day(transaction_date) AS DOUBLE), unit_price) > 0 AND regr_syy(CAST(day(transaction_date) AS DOUBLE), unit_price) > 0 THEN greatest(least(regr_sxy(CAST(day(transaction_date) AS DOUBLE), unit_price) / sqrt(regr_sxx(CAST(day(transaction_date) AS DOUBLE), unit_price) * regr_syy(CAST(day(transaction_date) AS DOUBLE), unit_price)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'total_amount' AS x, 'transaction_qty' AS y, (SELECT CASE WHEN regr_count(CAST(transaction_qty AS DOUBLE), total_amount) >= 2 AND regr_sxx(CAST(transaction_qty AS DOUBLE), total_amount) > 0 AND regr_syy(CAST(transaction_qty AS DOUBLE), total_amount) > 0 THEN greatest(least(regr_sxy(CAST(transaction_qty AS DOUBLE), total_amount) / sqrt(regr_sxx(CAST(transaction_qty AS DOUBLE), total_amount) * regr_syy(CAST(transaction_qty AS DOUBLE), total_amount)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'total_amount' AS x, 'unit_price' AS y, (SELECT CASE WHEN regr_count(unit_price, total_amount) >= 2 AND regr_sxx(unit_price, total_amount) > 0 AND regr_syy(unit_price, total_amount) > 0 THEN greatest(least(regr_sxy(unit_price, total_amount) / sqrt(regr_sxx(unit_price, total_amount) * regr_syy(unit_price, total_amount)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'total_amount' AS x, 'total_amount' AS y, (SELECT CASE WHEN regr_count(total_amount, total_amount) >= 2 AND regr_sxx(total_amount, total_amount) > 0 AND regr_syy(total_amount, total_amount) > 0 THEN 1.0 END FROM s) AS correlation
UNION ALL
SELECT 'total_amount' AS x, 'hour' AS y, (SELECT CASE WHEN regr_count(CAST(hour AS DOUBLE), total_amount) >= 2 AND regr_sxx(CAST(hour AS DOUBLE), total_amount) > 0 AND regr_syy(CAST(hour AS DOUBLE), total_amount) > 0 THEN greatest(least(regr_sxy(CAST(hour AS DOUBLE), total_amount) / sqrt(regr_sxx(CAST(hour AS DOUBLE), total_amount) * regr_syy(CAST(hour AS DOUBLE), total_amount)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'total_amount' AS x, 'month' AS y, (SELECT CASE WHEN regr_count(CAST(month(transaction_date) AS DOUBLE), total_amount) >= 2 AND regr_sxx(CAST(month(transaction_date) AS DOUBLE), total_amount) > 0 AND regr_syy(CAST(month(transaction_date) AS DOUBLE), total_amount) > 0 THEN greatest(least(regr_sxy(CAST(month(transaction_date) AS DOUBLE), total_amount) / sqrt(regr_sxx(CAST(month(transaction_date) AS DOUBLE), total_amount) * regr_syy(CAST(month(transaction_date) AS DOUBLE), total_amount)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'total_amount' AS x, 'day' AS y, (SELECT CASE WHEN regr_count(CAST(day(transaction_date) AS DOUBLE), total_amount) >= 2 AND regr_sxx(CAST(day(transaction_date) AS DOUBLE), total_amount) > 0 AND regr_syy(CAST(day(transaction_date) AS DOUBLE), total_amount) > 0 THEN greatest(least(regr_sxy(CAST(day(transaction_date) AS DOUBLE), total_amount) / sqrt(regr_sxx(CAST(day(transaction_date) AS DOUBLE), total_amount) * regr_syy(CAST(day(transaction_date) AS DOUBLE), total_amount)), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'hour' AS x, 'transaction_qty' AS y, (SELECT CASE WHEN regr_count(CAST(transaction_qty AS DOUBLE), CAST(hour AS DOUBLE)) >= 2 AND regr_sxx(CAST(transaction_qty AS DOUBLE), CAST(hour AS DOUBLE)) > 0 AND regr_syy(CAST(transaction_qty AS DOUBLE), CAST(hour AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(transaction_qty AS DOUBLE), CAST(hour AS DOUBLE)) / sqrt(regr_sxx(CAST(transaction_qty AS DOUBLE), CAST(hour AS DOUBLE)) * regr_syy(CAST(transaction_qty AS DOUBLE), CAST(hour AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'hour' AS x, 'unit_price' AS y, (SELECT CASE WHEN regr_count(unit_price, CAST(hour AS DOUBLE)) >= 2 AND regr_sxx(unit_price, CAST(hour AS DOUBLE)) > 0 AND regr_syy(unit_price, CAST(hour AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(unit_price, CAST(hour AS DOUBLE)) / sqrt(regr_sxx(unit_price, CAST(hour AS DOUBLE)) * regr_syy(unit_price, CAST(hour AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'hour' AS x, 'total_amount' AS y, (SELECT CASE WHEN regr_count(total_amount, CAST(hour AS DOUBLE)) >= 2 AND regr_sxx(total_amount, CAST(hour AS DOUBLE)) > 0 AND regr_syy(total_amount, CAST(hour AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(total_amount, CAST(hour AS DOUBLE)) / sqrt(regr_sxx(total_amount, CAST(hour AS DOUBLE)) * regr_syy(total_amount, CAST(hour AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'hour' AS x, 'hour' AS y, (SELECT CASE WHEN regr_count(CAST(hour AS DOUBLE), CAST(hour AS DOUBLE)) >= 2 AND regr_sxx(CAST(hour AS DOUBLE), CAST(hour AS DOUBLE)) > 0 AND regr_syy(CAST(hour AS DOUBLE), CAST(hour AS DOUBLE)) > 0 THEN 1.0 END FROM s) AS correlation
UNION ALL
SELECT 'hour' AS x, 'month' AS y, (SELECT CASE WHEN regr_count(CAST(month(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) >= 2 AND regr_sxx(CAST(month(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) > 0 AND regr_syy(CAST(month(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(month(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) / sqrt(regr_sxx(CAST(month(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) * regr_syy(CAST(month(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'hour' AS x, 'day' AS y, (SELECT CASE WHEN regr_count(CAST(day(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) >= 2 AND regr_sxx(CAST(day(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) > 0 AND regr_syy(CAST(day(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(day(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) / sqrt(regr_sxx(CAST(day(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE)) * regr_syy(CAST(day(transaction_date) AS DOUBLE), CAST(hour AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'month' AS x, 'transaction_qty' AS y, (SELECT CASE WHEN regr_count(CAST(transaction_qty AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(transaction_qty AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(transaction_qty AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(transaction_qty AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(CAST(transaction_qty AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) * regr_syy(CAST(transaction_qty AS DOUBLE), CAST(month(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'month' AS x, 'unit_price' AS y, (SELECT CASE WHEN regr_count(unit_price, CAST(month(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(unit_price, CAST(month(transaction_date) AS DOUBLE)) > 0 AND regr_syy(unit_price, CAST(month(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(unit_price, CAST(month(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(unit_price, CAST(month(transaction_date) AS DOUBLE)) * regr_syy(unit_price, CAST(month(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'month' AS x, 'total_amount' AS y, (SELECT CASE WHEN regr_count(total_amount, CAST(month(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(total_amount, CAST(month(transaction_date) AS DOUBLE)) > 0 AND regr_syy(total_amount, CAST(month(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(total_amount, CAST(month(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(total_amount, CAST(month(transaction_date) AS DOUBLE)) * regr_syy(total_amount, CAST(month(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'month' AS x, 'hour' AS y, (SELECT CASE WHEN regr_count(CAST(hour AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(hour AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(hour AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(hour AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(CAST(hour AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) * regr_syy(CAST(hour AS DOUBLE), CAST(month(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'month' AS x, 'month' AS y, (SELECT CASE WHEN regr_count(CAST(month(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(month(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(month(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 THEN 1.0 END FROM s) AS correlation
UNION ALL
SELECT 'month' AS x, 'day' AS y, (SELECT CASE WHEN regr_count(CAST(day(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(day(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(day(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(day(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(CAST(day(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE)) * regr_syy(CAST(day(transaction_date) AS DOUBLE), CAST(month(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'day' AS x, 'transaction_qty' AS y, (SELECT CASE WHEN regr_count(CAST(transaction_qty AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(transaction_qty AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(transaction_qty AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(transaction_qty AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(CAST(transaction_qty AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) * regr_syy(CAST(transaction_qty AS DOUBLE), CAST(day(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'day' AS x, 'unit_price' AS y, (SELECT CASE WHEN regr_count(unit_price, CAST(day(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(unit_price, CAST(day(transaction_date) AS DOUBLE)) > 0 AND regr_syy(unit_price, CAST(day(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(unit_price, CAST(day(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(unit_price, CAST(day(transaction_date) AS DOUBLE)) * regr_syy(unit_price, CAST(day(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'day' AS x, 'total_amount' AS y, (SELECT CASE WHEN regr_count(total_amount, CAST(day(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(total_amount, CAST(day(transaction_date) AS DOUBLE)) > 0 AND regr_syy(total_amount, CAST(day(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(total_amount, CAST(day(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(total_amount, CAST(day(transaction_date) AS DOUBLE)) * regr_syy(total_amount, CAST(day(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'day' AS x, 'hour' AS y, (SELECT CASE WHEN regr_count(CAST(hour AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(hour AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(hour AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(hour AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(CAST(hour AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) * regr_syy(CAST(hour AS DOUBLE), CAST(day(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'day' AS x, 'month' AS y, (SELECT CASE WHEN regr_count(CAST(month(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(month(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(month(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 THEN greatest(least(regr_sxy(CAST(month(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) / sqrt(regr_sxx(CAST(month(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) * regr_syy(CAST(month(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE))), 1.0), -1.0) END FROM s) AS correlation
UNION ALL
SELECT 'day' AS x, 'day' AS y, (SELECT CASE WHEN regr_count(CAST(day(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) >= 2 AND regr_sxx(CAST(day(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 AND regr_syy(CAST(day(transaction_date) AS DOUBLE), CAST(day(transaction_date) AS DOUBLE)) > 0 THEN 1.0 END FROM s) AS correlation
