-- Silver form of review_loads: distinct rows, then nulls filled by column type.
SELECT coalesce(review_id, 'Não informado') AS review_id,
       coalesce(order_id, 'Não informado') AS order_id,
       coalesce(review_score, 0) AS review_score,
       coalesce(review_comment_title, 'Não informado') AS review_comment_title,
       coalesce(review_comment_message, 'Não informado') AS review_comment_message,
       coalesce(review_creation_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS review_creation_date,
       coalesce(review_answer_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS review_answer_timestamp,
       coalesce(row_ingestion_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS row_ingestion_timestamp
FROM (SELECT DISTINCT * FROM review_loads) AS d
