-- Word occurrences and reviews containing them per review score.
WITH cur_reviews AS (SELECT * FROM review_loads QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY row_ingestion_timestamp DESC) = 1),
w AS (SELECT review_id, order_id, review_score, lower(unnest(regexp_extract_all(coalesce(review_comment_title, ''), '\p{L}+'))) AS word FROM cur_reviews
      UNION ALL
      SELECT review_id, order_id, review_score, lower(unnest(regexp_extract_all(coalesce(review_comment_message, ''), '\p{L}+'))) AS word FROM cur_reviews)
SELECT review_score, word, count(*) AS occurrences, count(DISTINCT (review_id, order_id)) AS reviews FROM w GROUP BY 1, 2
