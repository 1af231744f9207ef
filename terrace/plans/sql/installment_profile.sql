-- Credit-card payments per number of installments.
WITH cur_payments AS (SELECT * FROM payment_loads QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT payment_installments, count(*) AS payments, coalesce(sum(payment_value), 0.0) AS total_value, avg(payment_value) AS avg_value
FROM cur_payments WHERE payment_type = 'credit_card' GROUP BY 1
