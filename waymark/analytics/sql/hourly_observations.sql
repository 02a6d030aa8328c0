-- The last stored temperature per city and clock hour.
-- uses: cleaned_current
SELECT city, date_trunc('hour', date) AS hour, date AS observed_at, temperature AS observed
FROM cleaned_current
WHERE city <> '' AND date IS NOT NULL AND temperature IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY city, hour)
