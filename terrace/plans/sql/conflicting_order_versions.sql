-- Orders whose rows differ in content across loads.
WITH c AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         min(row_ingestion_timestamp) AS f, max(row_ingestion_timestamp) AS l
  FROM order_loads GROUP BY ALL)
SELECT order_id, count(*) AS versions, min(f) AS first_seen, max(l) AS last_seen
FROM c GROUP BY order_id HAVING count(*) > 1
