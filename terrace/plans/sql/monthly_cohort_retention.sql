-- Active persons of each first-purchase cohort by months since the cohort.
WITH cur_orders AS (SELECT *, lower(trim(order_status)) AS status FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1), person_orders AS (SELECT o.*, c.customer_unique_id FROM cur_orders o JOIN cur_customers c USING (customer_id)),
pm AS (SELECT DISTINCT customer_unique_id,
              year(order_purchase_timestamp AT TIME ZONE 'UTC') * 12 + month(order_purchase_timestamp AT TIME ZONE 'UTC') - 1 AS m
       FROM person_orders),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_unique_id) AS cm FROM pm),
a AS (SELECT cm, m - cm AS months_since, count(*) AS active FROM c GROUP BY 1, 2),
s AS (SELECT cm, count(*) AS cohort_size FROM c WHERE m = cm GROUP BY 1)
SELECT printf('%04d-%02d', CAST(floor(a.cm / 12) AS INTEGER), CAST(a.cm % 12 + 1 AS INTEGER)) AS cohort,
       CAST(months_since AS INTEGER) AS months_since, active, cohort_size, active / cohort_size AS retention
FROM a JOIN s USING (cm)
