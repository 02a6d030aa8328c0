-- The daily table after a refresh. New rows are numbered without gaps here; only their order matters.
-- uses: daily_elements
WITH batch AS (
    SELECT * FROM daily_elements
    WHERE ingested_at >= TIMESTAMP '{run_time}' - INTERVAL 1 DAY
    QUALIFY arrival = max(arrival) OVER (PARTITION BY city, date)
)
SELECT * FROM silver_daily AS stored
WHERE NOT EXISTS (
    SELECT 1 FROM batch
    WHERE batch.city = stored.city
        AND stored.date BETWEEN (SELECT min(date) FROM batch) AND (SELECT max(date) FROM batch))
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM silver_daily) + row_number() OVER (ORDER BY arrival),
    city, date, temp_max, temp_min, wind_speed_max, weather_code, ingested_at
FROM batch
