-- Silver form of customer_loads: distinct rows, then nulls filled by column type.
SELECT coalesce(customer_id, 'Não informado') AS customer_id,
       coalesce(customer_unique_id, 'Não informado') AS customer_unique_id,
       coalesce(customer_zip_code_prefix, 'Não informado') AS customer_zip_code_prefix,
       coalesce(customer_city, 'Não informado') AS customer_city,
       coalesce(customer_state, 'Não informado') AS customer_state,
       coalesce(row_ingestion_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS row_ingestion_timestamp
FROM (SELECT DISTINCT * FROM customer_loads) AS d
