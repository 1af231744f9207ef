-- Order loads arriving more than 30 days after purchase.
SELECT DISTINCT order_id, row_ingestion_timestamp, order_purchase_timestamp,
       CAST(floor((epoch_us(row_ingestion_timestamp) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS lag_days
FROM order_loads
WHERE epoch_us(row_ingestion_timestamp) - epoch_us(order_purchase_timestamp) > 30 * 86400000000
