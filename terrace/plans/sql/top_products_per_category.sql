-- Five best-selling products per category by units, ties kept.
WITH cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_products AS (SELECT * FROM product_loads QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_ingestion_timestamp DESC) = 1),
u AS (SELECT product_id, count(*) AS units FROM cur_lines GROUP BY 1),
c AS (SELECT u.*, coalesce(lower(trim(p.product_category_name)), 'unknown') AS category FROM u LEFT JOIN cur_products p USING (product_id)),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY units DESC) AS INTEGER) AS rank FROM c)
SELECT category, product_id, units, rank FROM k WHERE rank <= 5
