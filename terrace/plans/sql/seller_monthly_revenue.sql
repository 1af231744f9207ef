-- Lines, revenue and freight per seller and purchase month of current lines on current orders.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT l.seller_id, strftime(o.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS lines,
       coalesce(sum(l.price), 0.0) AS revenue, coalesce(sum(l.freight_value), 0.0) AS freight
FROM cur_lines l JOIN cur_orders o USING (order_id) GROUP BY 1, 2
