-- Silver form of seller_loads: distinct rows, then nulls filled by column type.
SELECT coalesce(seller_id, 'Não informado') AS seller_id,
       coalesce(seller_zip_code_prefix, 'Não informado') AS seller_zip_code_prefix,
       coalesce(seller_city, 'Não informado') AS seller_city,
       coalesce(seller_state, 'Não informado') AS seller_state,
       coalesce(row_ingestion_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS row_ingestion_timestamp
FROM (SELECT DISTINCT * FROM seller_loads) AS d
