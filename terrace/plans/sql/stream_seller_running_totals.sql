-- Final per-seller totals over every order line.
SELECT seller_id, count(*) AS lines, coalesce(sum(price), 0.0) AS revenue, max(row_ingestion_timestamp) AS last_loaded_at
FROM order_item_loads GROUP BY 1
