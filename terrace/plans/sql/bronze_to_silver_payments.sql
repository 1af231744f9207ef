-- Silver form of payment_loads: distinct rows, then nulls filled by column type.
SELECT coalesce(order_id, 'Não informado') AS order_id,
       coalesce(payment_sequential, 0) AS payment_sequential,
       coalesce(payment_type, 'Não informado') AS payment_type,
       coalesce(payment_installments, 0) AS payment_installments,
       payment_value,
       coalesce(row_ingestion_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS row_ingestion_timestamp
FROM (SELECT DISTINCT * FROM payment_loads) AS d
