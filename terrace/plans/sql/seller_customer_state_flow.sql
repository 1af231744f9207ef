-- Lines and revenue from seller states to customer states.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_sellers AS (SELECT * FROM seller_loads QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT s.seller_state, c.customer_state, count(*) AS lines, coalesce(sum(l.price), 0.0) AS revenue,
       s.seller_state = c.customer_state AS same_state
FROM cur_lines l JOIN cur_orders o USING (order_id) JOIN cur_customers c ON c.customer_id = o.customer_id
JOIN cur_sellers s ON s.seller_id = l.seller_id GROUP BY 1, 2
