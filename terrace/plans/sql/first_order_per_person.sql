-- Each person's first current order with its lines and value.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1), person_orders AS (SELECT o.*, c.customer_unique_id FROM cur_orders o JOIN cur_customers c USING (customer_id)),
f AS (SELECT * FROM person_orders QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1),
v AS (SELECT order_id, count(*) AS lines, sum(price) AS value FROM cur_lines GROUP BY 1)
SELECT f.customer_unique_id, f.order_id, f.order_purchase_timestamp, coalesce(v.lines, 0) AS lines, coalesce(v.value, 0.0) AS first_value
FROM f LEFT JOIN v USING (order_id)
