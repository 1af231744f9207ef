-- Status changes between consecutive loads of each order.
WITH s AS (SELECT DISTINCT order_id, row_ingestion_timestamp, lower(trim(order_status)) AS status FROM order_loads),
l AS (SELECT *, lag(status) OVER w AS old_status, lag(row_ingestion_timestamp) OVER w AS p FROM s
      WINDOW w AS (PARTITION BY order_id ORDER BY row_ingestion_timestamp))
SELECT order_id, row_ingestion_timestamp, old_status, status AS new_status FROM l
WHERE p IS NOT NULL AND old_status IS DISTINCT FROM status
