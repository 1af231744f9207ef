-- Payments, value, value share and mean installments per payment type.
WITH cur_payments AS (SELECT * FROM payment_loads QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY row_ingestion_timestamp DESC) = 1),
t AS (SELECT payment_type, count(*) AS payments, coalesce(sum(payment_value), 0.0) AS total_value, avg(payment_installments) AS avg_installments FROM cur_payments GROUP BY 1)
SELECT payment_type, payments, total_value, total_value / sum(total_value) OVER () AS value_share, avg_installments FROM t
