-- Order lines at the sales grain, deduplicated.
SELECT DISTINCT order_id, product_id, seller_id, shipping_limit_date, price, freight_value, row_ingestion_timestamp
FROM order_item_loads
