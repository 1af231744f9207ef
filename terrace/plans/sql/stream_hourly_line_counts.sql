-- Lines and value per hour of ingestion.
SELECT time_bucket(INTERVAL 1 HOUR, row_ingestion_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, row_ingestion_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, coalesce(sum(price), 0.0) AS value
FROM order_item_loads GROUP BY 1, 2
