-- Null counts per bronze table, load day and column over distinct rows.
WITH cells AS (
SELECT 'order_loads' AS table_name, load_day, column_name, value IS NULL AS absent
FROM (SELECT CAST(row_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM order_loads))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_day)))
UNION ALL
SELECT 'order_item_loads' AS table_name, load_day, column_name, value IS NULL AS absent
FROM (SELECT CAST(row_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM order_item_loads))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_day)))
UNION ALL
SELECT 'customer_loads' AS table_name, load_day, column_name, value IS NULL AS absent
FROM (SELECT CAST(row_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM customer_loads))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_day)))
UNION ALL
SELECT 'payment_loads' AS table_name, load_day, column_name, value IS NULL AS absent
FROM (SELECT CAST(row_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM payment_loads))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_day)))
UNION ALL
SELECT 'review_loads' AS table_name, load_day, column_name, value IS NULL AS absent
FROM (SELECT CAST(row_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM review_loads))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_day)))
UNION ALL
SELECT 'product_loads' AS table_name, load_day, column_name, value IS NULL AS absent
FROM (SELECT CAST(row_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM product_loads))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_day)))
UNION ALL
SELECT 'seller_loads' AS table_name, load_day, column_name, value IS NULL AS absent
FROM (SELECT CAST(row_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM seller_loads))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_day)))),
days AS (SELECT table_name, load_day, column_name, count(*) AS row_count, count(*) FILTER (WHERE absent) AS null_count FROM cells GROUP BY ALL)
SELECT *, null_count / row_count AS null_share,
       lag(null_count / row_count) OVER (PARTITION BY table_name, column_name ORDER BY load_day) AS previous_share
FROM days
