-- Each order line key with its first load stamp and number of loads.
SELECT order_id, order_item_id, min(row_ingestion_timestamp) AS first_loaded_at, count(DISTINCT row_ingestion_timestamp) AS loads
FROM order_item_loads GROUP BY 1, 2
