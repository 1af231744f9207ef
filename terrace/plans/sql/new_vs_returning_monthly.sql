-- New and returning buyers and orders per month.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1), person_orders AS (SELECT o.*, c.customer_unique_id FROM cur_orders o JOIN cur_customers c USING (customer_id)),
po AS (SELECT customer_unique_id, strftime(order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month FROM person_orders),
f AS (SELECT customer_unique_id, min(month) AS first_month FROM po GROUP BY 1),
b AS (SELECT DISTINCT po.customer_unique_id, po.month, po.month = f.first_month AS is_new FROM po JOIN f USING (customer_unique_id))
SELECT b.month, count(*) AS buyers, count(*) FILTER (WHERE is_new) AS new_buyers, count(*) FILTER (WHERE NOT is_new) AS returning_buyers,
       any_value(o.orders) AS orders
FROM b JOIN (SELECT month, count(*) AS orders FROM po GROUP BY 1) o USING (month) GROUP BY 1
