-- Sale lines joined to store and product, with amount, hour and weekday name.
SELECT * FROM {{sales}}
