-- Delivered current orders that arrived on a later UTC date than promised.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT order_id, customer_id, order_estimated_delivery_date, order_delivered_customer_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE), CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM cur_orders
WHERE status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  AND CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE) > CAST(order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE)
