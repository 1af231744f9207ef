-- Total, distinct (nulls equal) and surplus rows of every bronze table.
SELECT 'order_loads' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_loads)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_loads)) AS duplicate_rows
FROM order_loads
UNION ALL
SELECT 'order_item_loads' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_item_loads)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_item_loads)) AS duplicate_rows
FROM order_item_loads
UNION ALL
SELECT 'customer_loads' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_loads)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_loads)) AS duplicate_rows
FROM customer_loads
UNION ALL
SELECT 'payment_loads' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_loads)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_loads)) AS duplicate_rows
FROM payment_loads
UNION ALL
SELECT 'review_loads' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM review_loads)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM review_loads)) AS duplicate_rows
FROM review_loads
UNION ALL
SELECT 'product_loads' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product_loads)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_loads)) AS duplicate_rows
FROM product_loads
UNION ALL
SELECT 'seller_loads' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM seller_loads)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM seller_loads)) AS duplicate_rows
FROM seller_loads
