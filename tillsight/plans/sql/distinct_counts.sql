-- Distinct store names and products in the till exports.
SELECT count(DISTINCT store_location) AS stores, count(DISTINCT product_id) AS products FROM pos_lines
