-- Negative quantities, prices and amounts in the joined sales rows.
SELECT count_if(transaction_qty < 0) AS negative_qty, count_if(unit_price < 0) AS negative_price,
       count_if(total_amount < 0) AS negative_amount
FROM {{sales}} s
