-- Days between each person's consecutive current orders.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1), person_orders AS (SELECT o.*, c.customer_unique_id FROM cur_orders o JOIN cur_customers c USING (customer_id))
SELECT customer_unique_id, order_id, order_purchase_timestamp,
       lag(order_purchase_timestamp) OVER w AS previous_purchase,
       (epoch_us(order_purchase_timestamp) - epoch_us(lag(order_purchase_timestamp) OVER w)) / 86400000000.0 AS gap_days
FROM person_orders WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
