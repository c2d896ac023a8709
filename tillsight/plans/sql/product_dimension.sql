-- First non-null labels in file order and the mean charged price per product.
SELECT product_id,
       first(product_category ORDER BY source_file, source_row) FILTER (WHERE product_category IS NOT NULL) AS product_category,
       first(product_type ORDER BY source_file, source_row) FILTER (WHERE product_type IS NOT NULL) AS product_type,
       first(product_detail ORDER BY source_file, source_row) FILTER (WHERE product_detail IS NOT NULL) AS product_detail,
       avg(unit_price) AS unit_price
FROM pos_lines WHERE product_id IS NOT NULL GROUP BY product_id
