-- Order lines with the product record known at purchase, or the earliest one.
WITH cur_orders AS (SELECT * FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1),
cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1),
records AS (
SELECT DISTINCT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, row_ingestion_timestamp FROM product_update_loads
UNION
SELECT DISTINCT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, row_ingestion_timestamp FROM product_loads
WHERE (product_id, row_ingestion_timestamp) NOT IN (SELECT (product_id, row_ingestion_timestamp) FROM product_update_loads))
SELECT order_id, order_item_id, order_purchase_timestamp, l.product_id, price, r.row_ingestion_timestamp AS product_loaded_at,
       product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM cur_lines l JOIN cur_orders o USING (order_id) LEFT JOIN records r ON r.product_id = l.product_id
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY r.row_ingestion_timestamp <= order_purchase_timestamp DESC,
    CASE WHEN r.row_ingestion_timestamp <= order_purchase_timestamp THEN -epoch_us(r.row_ingestion_timestamp) ELSE epoch_us(r.row_ingestion_timestamp) END) = 1
