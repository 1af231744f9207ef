-- Share of freight in what each state's customers pay for their lines.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT c.customer_state, count(*) AS lines, sum(l.price) AS price_total, sum(l.freight_value) AS freight_total,
       sum(l.freight_value) / (sum(l.price) + sum(l.freight_value)) AS freight_share
FROM cur_lines l JOIN cur_orders o USING (order_id) JOIN cur_customers c ON c.customer_id = o.customer_id
WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL GROUP BY 1
