-- Current orders per normalized status.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT status AS order_status, count(*) AS orders FROM cur_orders GROUP BY status
