-- Product pairs bought together in at least two current orders.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1),
b AS (SELECT DISTINCT l.order_id, l.product_id FROM cur_lines l JOIN cur_orders o USING (order_id)),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS orders, count(*) / any_value(n.baskets) AS support
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id, n
GROUP BY 1, 2 HAVING count(*) >= 2
