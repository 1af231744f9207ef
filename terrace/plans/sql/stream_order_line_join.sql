-- Order rows paired with line rows loaded within three days of each other.
SELECT o.order_id, o.order_status, o.row_ingestion_timestamp AS order_loaded_at, l.order_item_id, l.product_id, l.price,
       l.row_ingestion_timestamp AS line_loaded_at
FROM order_loads o JOIN order_item_loads l ON o.order_id = l.order_id
 AND l.row_ingestion_timestamp BETWEEN o.row_ingestion_timestamp - INTERVAL 3 DAY AND o.row_ingestion_timestamp + INTERVAL 3 DAY
