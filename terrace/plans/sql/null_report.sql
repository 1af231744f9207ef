-- Null count per column over the distinct rows of every bronze table.
SELECT 'order_loads' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'order_approved_at' AS column_name, count(*) FILTER (WHERE order_approved_at IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_loads' AS table_name, 'row_ingestion_timestamp' AS column_name, count(*) FILTER (WHERE row_ingestion_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'shipping_limit_date' AS column_name, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'freight_value' AS column_name, count(*) FILTER (WHERE freight_value IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'order_item_loads' AS table_name, 'row_ingestion_timestamp' AS column_name, count(*) FILTER (WHERE row_ingestion_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM order_item_loads)
UNION ALL
SELECT 'customer_loads' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM customer_loads)
UNION ALL
SELECT 'customer_loads' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM customer_loads)
UNION ALL
SELECT 'customer_loads' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS null_count FROM (SELECT DISTINCT * FROM customer_loads)
UNION ALL
SELECT 'customer_loads' AS table_name, 'customer_city' AS column_name, count(*) FILTER (WHERE customer_city IS NULL) AS null_count FROM (SELECT DISTINCT * FROM customer_loads)
UNION ALL
SELECT 'customer_loads' AS table_name, 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL) AS null_count FROM (SELECT DISTINCT * FROM customer_loads)
UNION ALL
SELECT 'customer_loads' AS table_name, 'row_ingestion_timestamp' AS column_name, count(*) FILTER (WHERE row_ingestion_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM customer_loads)
UNION ALL
SELECT 'payment_loads' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM payment_loads)
UNION ALL
SELECT 'payment_loads' AS table_name, 'payment_sequential' AS column_name, count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count FROM (SELECT DISTINCT * FROM payment_loads)
UNION ALL
SELECT 'payment_loads' AS table_name, 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL) AS null_count FROM (SELECT DISTINCT * FROM payment_loads)
UNION ALL
SELECT 'payment_loads' AS table_name, 'payment_installments' AS column_name, count(*) FILTER (WHERE payment_installments IS NULL) AS null_count FROM (SELECT DISTINCT * FROM payment_loads)
UNION ALL
SELECT 'payment_loads' AS table_name, 'payment_value' AS column_name, count(*) FILTER (WHERE payment_value IS NULL) AS null_count FROM (SELECT DISTINCT * FROM payment_loads)
UNION ALL
SELECT 'payment_loads' AS table_name, 'row_ingestion_timestamp' AS column_name, count(*) FILTER (WHERE row_ingestion_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM payment_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'review_comment_title' AS column_name, count(*) FILTER (WHERE review_comment_title IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'review_comment_message' AS column_name, count(*) FILTER (WHERE review_comment_message IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'review_creation_date' AS column_name, count(*) FILTER (WHERE review_creation_date IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'review_answer_timestamp' AS column_name, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'review_loads' AS table_name, 'row_ingestion_timestamp' AS column_name, count(*) FILTER (WHERE row_ingestion_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM review_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_name_length' AS column_name, count(*) FILTER (WHERE product_name_length IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_description_length' AS column_name, count(*) FILTER (WHERE product_description_length IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_photos_qty' AS column_name, count(*) FILTER (WHERE product_photos_qty IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (WHERE product_weight_g IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_length_cm' AS column_name, count(*) FILTER (WHERE product_length_cm IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_height_cm' AS column_name, count(*) FILTER (WHERE product_height_cm IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'product_width_cm' AS column_name, count(*) FILTER (WHERE product_width_cm IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'product_loads' AS table_name, 'row_ingestion_timestamp' AS column_name, count(*) FILTER (WHERE row_ingestion_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM product_loads)
UNION ALL
SELECT 'seller_loads' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_count FROM (SELECT DISTINCT * FROM seller_loads)
UNION ALL
SELECT 'seller_loads' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS null_count FROM (SELECT DISTINCT * FROM seller_loads)
UNION ALL
SELECT 'seller_loads' AS table_name, 'seller_city' AS column_name, count(*) FILTER (WHERE seller_city IS NULL) AS null_count FROM (SELECT DISTINCT * FROM seller_loads)
UNION ALL
SELECT 'seller_loads' AS table_name, 'seller_state' AS column_name, count(*) FILTER (WHERE seller_state IS NULL) AS null_count FROM (SELECT DISTINCT * FROM seller_loads)
UNION ALL
SELECT 'seller_loads' AS table_name, 'row_ingestion_timestamp' AS column_name, count(*) FILTER (WHERE row_ingestion_timestamp IS NULL) AS null_count FROM (SELECT DISTINCT * FROM seller_loads)
