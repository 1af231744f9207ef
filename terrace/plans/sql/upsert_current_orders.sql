-- Latest row of every order.
SELECT * FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1
