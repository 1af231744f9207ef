-- Address versions per customer with validity intervals.
WITH d AS (SELECT DISTINCT * FROM customer_loads),
m AS (
  SELECT *, lag(row_ingestion_timestamp) OVER w AS p_stamp, lag(customer_zip_code_prefix) OVER w AS pz,
         lag(customer_city) OVER w AS pc, lag(customer_state) OVER w AS ps
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY row_ingestion_timestamp)),
s AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         row_ingestion_timestamp AS valid_from
  FROM m
  WHERE p_stamp IS NULL OR customer_zip_code_prefix IS DISTINCT FROM pz OR customer_city IS DISTINCT FROM pc
     OR customer_state IS DISTINCT FROM ps)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM s
