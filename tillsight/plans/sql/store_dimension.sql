-- Distinct store id and name pairs of the till exports.
SELECT DISTINCT store_id, store_location FROM pos_lines
