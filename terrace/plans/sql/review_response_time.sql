-- Monthly distribution of hours from review request to answer.
WITH cur_reviews AS (SELECT * FROM review_loads QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY row_ingestion_timestamp DESC) = 1),
h AS (SELECT strftime(review_creation_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
             (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS hours FROM cur_reviews)
SELECT month, count(*) AS reviews, avg(hours) AS avg_hours, max(hours) AS max_hours, count(*) FILTER (WHERE hours <= 24) AS answered_within_1d
FROM h GROUP BY 1
