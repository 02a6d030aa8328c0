-- Known hourly temperatures and those interpolated in short holes.
-- uses: stg_hourly_weather
WITH
known AS (
    SELECT city, date, temp, lag(temp) OVER series AS earlier, date_diff('hour', lag(date) OVER series, date) AS span
    FROM stg_hourly_weather
    WHERE city <> '' AND temp IS NOT NULL AND date = date_trunc('hour', date)
    WINDOW series AS (PARTITION BY city ORDER BY date)
),
holes AS (SELECT *, unnest(range(1, span)) AS back FROM known WHERE span <= 7)
SELECT city, date, temp, false AS filled FROM known
UNION ALL
SELECT city, date - to_hours(back), temp + (earlier - temp) * back / span, true FROM holes
