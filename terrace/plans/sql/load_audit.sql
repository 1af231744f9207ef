-- Rows and distinct rows per load stamp of every bronze table.
SELECT 'order_loads' AS table_name, row_ingestion_timestamp, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM order_loads GROUP BY ALL) GROUP BY row_ingestion_timestamp
UNION ALL
SELECT 'order_item_loads' AS table_name, row_ingestion_timestamp, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM order_item_loads GROUP BY ALL) GROUP BY row_ingestion_timestamp
UNION ALL
SELECT 'customer_loads' AS table_name, row_ingestion_timestamp, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM customer_loads GROUP BY ALL) GROUP BY row_ingestion_timestamp
UNION ALL
SELECT 'payment_loads' AS table_name, row_ingestion_timestamp, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM payment_loads GROUP BY ALL) GROUP BY row_ingestion_timestamp
UNION ALL
SELECT 'review_loads' AS table_name, row_ingestion_timestamp, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM review_loads GROUP BY ALL) GROUP BY row_ingestion_timestamp
UNION ALL
SELECT 'product_loads' AS table_name, row_ingestion_timestamp, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM product_loads GROUP BY ALL) GROUP BY row_ingestion_timestamp
UNION ALL
SELECT 'seller_loads' AS table_name, row_ingestion_timestamp, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM seller_loads GROUP BY ALL) GROUP BY row_ingestion_timestamp
