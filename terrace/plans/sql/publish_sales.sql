-- Silver orders joined to the distinct silver lines.
WITH o AS (
  SELECT order_id, coalesce(customer_id, 'Não informado') AS customer_id,
         coalesce(order_status, 'Não informado') AS order_status,
         coalesce(order_purchase_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_purchase_timestamp,
         coalesce(order_approved_at, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_approved_at,
         coalesce(order_delivered_carrier_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_delivered_carrier_date,
         coalesce(order_delivered_customer_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_delivered_customer_date,
         coalesce(order_estimated_delivery_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS order_estimated_delivery_date,
         row_ingestion_timestamp
  FROM (SELECT DISTINCT * FROM order_loads)),
i AS (
  SELECT DISTINCT order_id, coalesce(product_id, 'Não informado') AS product_id,
         coalesce(seller_id, 'Não informado') AS seller_id,
         coalesce(shipping_limit_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS shipping_limit_date,
         price, freight_value, row_ingestion_timestamp
  FROM (SELECT DISTINCT * FROM order_item_loads))
SELECT o.*, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value
FROM o JOIN i ON o.order_id = i.order_id
