-- Silver form of order_loads: distinct rows, then nulls filled by column type.
SELECT coalesce(order_id, 'Não informado') AS order_id,
       coalesce(customer_id, 'Não informado') AS customer_id,
       coalesce(order_status, 'Não informado') AS order_status,
       coalesce(order_purchase_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_purchase_timestamp,
       coalesce(order_approved_at, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_approved_at,
       coalesce(order_delivered_carrier_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_delivered_carrier_date,
       coalesce(order_delivered_customer_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_delivered_customer_date,
       coalesce(order_estimated_delivery_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_estimated_delivery_date,
       coalesce(row_ingestion_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS row_ingestion_timestamp
FROM (SELECT DISTINCT * FROM order_loads) AS d
