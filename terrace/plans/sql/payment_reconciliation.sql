-- Current orders whose payments differ from line price plus freight by more than 0.01.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_payments AS (SELECT * FROM payment_loads QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY row_ingestion_timestamp DESC) = 1),
i AS (SELECT order_id, sum(coalesce(price, 0.0) + coalesce(freight_value, 0.0)) AS items_total FROM cur_lines GROUP BY 1),
p AS (SELECT order_id, sum(coalesce(payment_value, 0.0)) AS payments_total FROM cur_payments GROUP BY 1),
j AS (SELECT o.order_id, i.items_total, p.payments_total, round(p.payments_total - i.items_total, 2) AS difference
      FROM cur_orders o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id))
SELECT * FROM j WHERE difference IS NULL OR abs(difference) > 0.01
