-- Current orders per UTC purchase date, every date in range, with a trailing 7-day total.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1),
d AS (SELECT CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS purchase_date, count(*) AS orders FROM cur_orders GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS purchase_date FROM d),
f AS (SELECT s.purchase_date, coalesce(d.orders, 0) AS orders FROM spine s LEFT JOIN d USING (purchase_date))
SELECT purchase_date, orders, sum(orders) OVER (ORDER BY purchase_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7d FROM f
