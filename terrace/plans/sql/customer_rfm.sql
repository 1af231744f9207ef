-- Recency (to 2025-01-01 UTC), frequency and monetary value per person.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1), person_orders AS (SELECT o.*, c.customer_unique_id FROM cur_orders o JOIN cur_customers c USING (customer_id)),
v AS (SELECT order_id, sum(price) AS value FROM cur_lines GROUP BY 1),
a AS (SELECT p.customer_unique_id, max(p.order_purchase_timestamp) AS last_purchase, count(*) AS frequency,
             coalesce(sum(coalesce(v.value, 0.0)), 0.0) AS monetary
      FROM person_orders p LEFT JOIN v USING (order_id) GROUP BY 1)
SELECT customer_unique_id, last_purchase,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_purchase)) / 86400000000.0) AS INTEGER) AS recency_days,
       frequency, monetary
FROM a
