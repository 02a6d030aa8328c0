-- The current table after a refresh. New rows are numbered without gaps here; only their order matters.
-- uses: current_elements
WITH batch AS (
    SELECT * FROM current_elements
    WHERE ingested_at >= TIMESTAMP '{run_time}' - INTERVAL 1 DAY
    QUALIFY arrival = max(arrival) OVER (PARTITION BY city)
)
SELECT * FROM silver_current AS stored
WHERE NOT EXISTS (
    SELECT 1 FROM batch
    WHERE batch.city = stored.city AND (stored.ingested_at >= TIMESTAMP '{run_time}' - INTERVAL 1 DAY
        OR stored.ingested_at = batch.ingested_at::DATE))
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM silver_current) + row_number() OVER (ORDER BY arrival),
    city, date, temperature, is_day, rain, snowfall, showers, weather_code, wind_speed, humidity,
    precipitation, ingested_at::DATE AS ingested_at
FROM batch
