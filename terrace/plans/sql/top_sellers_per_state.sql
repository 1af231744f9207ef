-- Ten sellers with the highest revenue among customers of each state.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1),
r AS (SELECT c.customer_state, l.seller_id, coalesce(sum(l.price), 0.0) AS revenue
      FROM cur_lines l JOIN cur_orders o USING (order_id) JOIN cur_customers c ON c.customer_id = o.customer_id GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank FROM r)
SELECT customer_state, rank, seller_id, revenue FROM k WHERE rank <= 10
