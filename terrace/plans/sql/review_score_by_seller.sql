-- Reviews, mean score and low-score share per seller.
WITH cur_lines AS (SELECT * FROM order_item_loads QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_ingestion_timestamp DESC) = 1), cur_reviews AS (SELECT * FROM review_loads QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY row_ingestion_timestamp DESC) = 1),
s AS (SELECT DISTINCT order_id, seller_id FROM cur_lines),
j AS (SELECT s.seller_id, r.review_score FROM cur_reviews r JOIN s USING (order_id) WHERE r.review_score IS NOT NULL)
SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_score, count(*) FILTER (WHERE review_score <= 2) / count(*) AS low_share
FROM j GROUP BY 1
