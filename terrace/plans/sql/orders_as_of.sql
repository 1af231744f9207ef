-- Every order as known at 2024-07-01 00:00:00 UTC.
SELECT * FROM order_loads WHERE row_ingestion_timestamp <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1
