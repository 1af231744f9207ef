-- Orders first loaded more than 30 whole days after purchase.
WITH f AS (SELECT * FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp) = 1)
SELECT order_id, order_purchase_timestamp, row_ingestion_timestamp AS first_loaded_at,
       CAST(floor((epoch_us(row_ingestion_timestamp) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS lag_days
FROM f
WHERE floor((epoch_us(row_ingestion_timestamp) - epoch_us(order_purchase_timestamp)) / 86400000000.0) > 30
