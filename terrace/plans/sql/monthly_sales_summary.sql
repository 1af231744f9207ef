-- Monthly orders, orders with lines, lines, revenue, freight and average ticket.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1),
po AS (SELECT order_id, count(*) AS lines, sum(price) AS p, sum(freight_value) AS f FROM cur_lines GROUP BY 1),
m AS (SELECT strftime(o.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS orders,
             count(po.lines) AS orders_with_lines, coalesce(sum(po.lines), 0) AS lines,
             coalesce(sum(po.p), 0.0) AS revenue, coalesce(sum(po.f), 0.0) AS freight
      FROM cur_orders o LEFT JOIN po USING (order_id) GROUP BY 1)
SELECT *, CASE WHEN orders_with_lines > 0 THEN (revenue + freight) / orders_with_lines END AS avg_ticket FROM m
