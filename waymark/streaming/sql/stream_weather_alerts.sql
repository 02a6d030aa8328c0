-- Every alert ever raised, and whether the newest forecast still raises it.
-- uses: daily_elements
WITH judged AS (
    SELECT trim(city, ' ') AS city, date, ingested_at, arrival,
        unnest(['heat', 'frost', 'storm']) AS alert,
        unnest([temp_max >= 38, temp_min <= 0, weather_code >= 95]) IS TRUE AS raised
    FROM daily_elements
)
SELECT city, date, alert, min(ingested_at) FILTER (raised) AS first_raised_at,
    max(ingested_at) AS last_forecast_at, last(raised ORDER BY arrival) AS active
FROM judged
WHERE city <> ''
GROUP BY city, date, alert
HAVING bool_or(raised)
