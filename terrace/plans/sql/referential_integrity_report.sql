-- Distinct broken references between the bronze tables.
SELECT 'lines_without_order' AS check_name, count(DISTINCT order_id) AS violations FROM order_item_loads WHERE order_id NOT IN (SELECT order_id FROM order_loads WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_lines', count(DISTINCT order_id) FROM order_loads WHERE order_id NOT IN (SELECT order_id FROM order_item_loads WHERE order_id IS NOT NULL)
UNION ALL SELECT 'payments_without_order', count(DISTINCT order_id) FROM payment_loads WHERE order_id NOT IN (SELECT order_id FROM order_loads WHERE order_id IS NOT NULL)
UNION ALL SELECT 'reviews_without_order', count(DISTINCT order_id) FROM review_loads WHERE order_id NOT IN (SELECT order_id FROM order_loads WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_customer', count(DISTINCT customer_id) FROM order_loads WHERE customer_id NOT IN (SELECT customer_id FROM customer_loads WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'lines_unknown_product', count(DISTINCT product_id) FROM order_item_loads WHERE product_id NOT IN (SELECT product_id FROM product_loads WHERE product_id IS NOT NULL)
UNION ALL SELECT 'lines_unknown_seller', count(DISTINCT seller_id) FROM order_item_loads WHERE seller_id NOT IN (SELECT seller_id FROM seller_loads WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'untranslated_categories', count(DISTINCT product_category_name) FROM product_loads WHERE product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)
