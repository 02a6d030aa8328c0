-- The landmarks table after a refresh. New rows are numbered without gaps here; only their order matters.
-- uses: landmark_elements
WITH batch AS (
    SELECT * FROM landmark_elements
    WHERE ingested_at >= TIMESTAMP '{run_time}' - INTERVAL 1 DAY
    QUALIFY arrival = max(arrival) OVER (PARTITION BY city, landmark_name)
)
SELECT * FROM silver_landmarks AS stored
WHERE NOT EXISTS (
    SELECT 1 FROM batch
    WHERE batch.city = stored.city AND stored.ingested_at >= TIMESTAMP '{run_time}' - INTERVAL 1 DAY)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM silver_landmarks) + row_number() OVER (ORDER BY arrival),
    city, score, distance, latitude, longitude, address, category, landmark_name, ingested_at
FROM batch
