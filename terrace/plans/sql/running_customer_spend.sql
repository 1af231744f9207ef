-- Cumulative spend of each person, order by order.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1), person_orders AS (SELECT o.*, c.customer_unique_id FROM cur_orders o JOIN cur_customers c USING (customer_id)),
v AS (SELECT order_id, sum(price) AS value FROM cur_lines GROUP BY 1),
o AS (SELECT p.customer_unique_id, p.order_id, p.order_purchase_timestamp, coalesce(v.value, 0.0) AS order_value
      FROM person_orders p LEFT JOIN v USING (order_id))
SELECT customer_unique_id, order_id, order_purchase_timestamp, order_value,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       sum(order_value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_value
FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
