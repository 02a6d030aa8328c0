-- The daily rows that a refresh would delete.
-- uses: daily_elements
WITH batch AS (SELECT city, date FROM daily_elements WHERE ingested_at >= TIMESTAMP '{run_time}' - INTERVAL 1 DAY)
SELECT id, city, date, scope_start, scope_end,
    EXISTS (SELECT 1 FROM batch WHERE batch.city = stored.city AND batch.date = stored.date) AS replaced
FROM silver_daily AS stored
JOIN (SELECT min(date) AS scope_start, max(date) AS scope_end FROM batch) ON date BETWEEN scope_start AND scope_end
WHERE city IN (SELECT city FROM batch)
