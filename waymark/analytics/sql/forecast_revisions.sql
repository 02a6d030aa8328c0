-- Each day's forecast high per city and date.
-- uses: daily_elements
WITH issued AS (
    SELECT trim(city, ' ') AS city, date, ingested_at::DATE AS issue_day, last(temp_max ORDER BY arrival) AS temp_max
    FROM daily_elements
    GROUP BY ALL
)
SELECT city, date, issue_day, (date - issue_day)::INT AS lead_days, (row_number() OVER history)::INT AS revision,
    temp_max, lag(temp_max) OVER history AS previous_temp_max, temp_max - previous_temp_max AS temp_change
FROM issued
WHERE city <> ''
WINDOW history AS (PARTITION BY city, date ORDER BY issue_day)
