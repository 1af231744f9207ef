-- One scorecard row per seller.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_reviews AS (SELECT * FROM review_loads QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY row_ingestion_timestamp DESC) = 1),
so AS (SELECT l.seller_id, l.order_id, sum(l.price) AS revenue,
              any_value(o.status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL) AS delivered,
              any_value(CAST(o.order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE) > CAST(o.order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE)) AS late
       FROM cur_lines l JOIN cur_orders o USING (order_id) GROUP BY 1, 2),
sc AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sn FROM cur_reviews GROUP BY 1),
a AS (SELECT so.seller_id, count(*) AS orders, coalesce(sum(revenue), 0.0) AS revenue,
             count(*) FILTER (WHERE delivered) AS delivered, count(*) FILTER (WHERE delivered AND late) AS late,
             sum(ss) AS ss, sum(sn) AS sn
      FROM so LEFT JOIN sc USING (order_id) GROUP BY 1)
SELECT seller_id, orders, revenue, delivered, late,
       CASE WHEN delivered > 0 THEN late / delivered END AS late_rate,
       CASE WHEN sn > 0 THEN ss / sn END AS avg_score
FROM a
