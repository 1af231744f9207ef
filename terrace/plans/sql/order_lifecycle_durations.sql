-- Mean hours between order milestones per purchase month.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT strftime(order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS orders,
       avg((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0) AS avg_approve_hours,
       avg((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600000000.0) AS avg_carrier_hours,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3600000000.0) AS avg_customer_hours
FROM cur_orders GROUP BY 1
