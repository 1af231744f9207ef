-- Attribute versions per product with validity intervals.
WITH records AS (
SELECT DISTINCT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, row_ingestion_timestamp FROM product_update_loads
UNION
SELECT DISTINCT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, row_ingestion_timestamp FROM product_loads
WHERE (product_id, row_ingestion_timestamp) NOT IN (SELECT (product_id, row_ingestion_timestamp) FROM product_update_loads)),
facts AS (SELECT product_id, row_ingestion_timestamp AS valid_from, row(product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm) AS facts, * EXCLUDE (product_id, row_ingestion_timestamp) FROM records),
marked AS (SELECT *, lag(facts) OVER w AS before, row_number() OVER w AS place FROM facts WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)),
versions AS (SELECT * EXCLUDE (facts, before, place) FROM marked WHERE place = 1 OR facts IS DISTINCT FROM before)
SELECT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
