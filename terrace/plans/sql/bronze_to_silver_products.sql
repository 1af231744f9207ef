-- Silver form of product_loads: distinct rows, then nulls filled by column type.
SELECT coalesce(product_id, 'Não informado') AS product_id,
       coalesce(product_category_name, 'Não informado') AS product_category_name,
       coalesce(product_name_length, 0) AS product_name_length,
       coalesce(product_description_length, 0) AS product_description_length,
       coalesce(product_photos_qty, 0) AS product_photos_qty,
       coalesce(product_weight_g, 0) AS product_weight_g,
       coalesce(product_length_cm, 0) AS product_length_cm,
       coalesce(product_height_cm, 0) AS product_height_cm,
       coalesce(product_width_cm, 0) AS product_width_cm,
       coalesce(row_ingestion_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS row_ingestion_timestamp
FROM (SELECT DISTINCT * FROM product_loads) AS d
