-- Lines handed to the carrier after their shipping limit, per seller and purchase month.
WITH cur_orders AS (SELECT * FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1),
cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT seller_id, strftime(order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS lines,
       count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_lines,
       count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) / count(*) AS late_share
FROM cur_lines JOIN cur_orders USING (order_id)
WHERE shipping_limit_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
GROUP BY 1, 2
