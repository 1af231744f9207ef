-- Lines and revenue per English category name.
WITH cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_products AS (SELECT * FROM product_loads QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_ingestion_timestamp DESC) = 1)
SELECT coalesce(t.product_category_name_english, lower(trim(p.product_category_name)), 'unknown') AS category,
       count(*) AS lines, coalesce(sum(l.price), 0.0) AS revenue
FROM cur_lines l LEFT JOIN cur_products p USING (product_id)
LEFT JOIN category_translation t ON t.product_category_name = lower(trim(p.product_category_name))
GROUP BY 1
