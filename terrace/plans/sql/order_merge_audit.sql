-- Inserted, updated and unchanged orders per load, merged in stamp order.
WITH d AS (SELECT DISTINCT * FROM order_loads),
p AS (
  SELECT *, lag(row_ingestion_timestamp) OVER w AS p_stamp,
         lag(customer_id) OVER w AS p1, lag(order_status) OVER w AS p2, lag(order_purchase_timestamp) OVER w AS p3,
         lag(order_approved_at) OVER w AS p4, lag(order_delivered_carrier_date) OVER w AS p5,
         lag(order_delivered_customer_date) OVER w AS p6, lag(order_estimated_delivery_date) OVER w AS p7
  FROM d WINDOW w AS (PARTITION BY order_id ORDER BY row_ingestion_timestamp)),
k AS (
  SELECT row_ingestion_timestamp,
         CASE WHEN p_stamp IS NULL THEN 'inserted'
              WHEN customer_id IS NOT DISTINCT FROM p1 AND order_status IS NOT DISTINCT FROM p2
               AND order_purchase_timestamp IS NOT DISTINCT FROM p3 AND order_approved_at IS NOT DISTINCT FROM p4
               AND order_delivered_carrier_date IS NOT DISTINCT FROM p5
               AND order_delivered_customer_date IS NOT DISTINCT FROM p6
               AND order_estimated_delivery_date IS NOT DISTINCT FROM p7 THEN 'unchanged'
              ELSE 'updated' END AS kind
  FROM p)
SELECT row_ingestion_timestamp, count(*) FILTER (WHERE kind = 'inserted') AS inserted,
       count(*) FILTER (WHERE kind = 'updated') AS updated, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM k GROUP BY row_ingestion_timestamp
