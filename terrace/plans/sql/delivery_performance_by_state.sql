-- Delivery time and lateness of delivered current orders per customer state.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1),
d AS (SELECT c.customer_state,
             (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS days,
             CAST(o.order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE) > CAST(o.order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE) AS late
      FROM cur_orders o JOIN cur_customers c USING (customer_id)
      WHERE o.status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
SELECT customer_state, count(*) AS orders, avg(days) AS avg_delivery_days, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late) / count(*) AS late_rate
FROM d GROUP BY 1
