-- Silver form of order_item_loads: distinct rows, then nulls filled by column type.
SELECT coalesce(order_id, 'Não informado') AS order_id,
       coalesce(order_item_id, 0) AS order_item_id,
       coalesce(product_id, 'Não informado') AS product_id,
       coalesce(seller_id, 'Não informado') AS seller_id,
       coalesce(shipping_limit_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS shipping_limit_date,
       price,
       freight_value,
       coalesce(row_ingestion_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS row_ingestion_timestamp
FROM (SELECT DISTINCT * FROM order_item_loads) AS d
