-- Hourly extremes beside the daily forecast.
-- uses: stg_hourly_weather, stg_daily_weather
WITH
hourly AS (
    SELECT city, date::DATE AS day, count(temp) AS n, max(temp) AS hourly_max, min(temp) AS hourly_min
    FROM stg_hourly_weather
    GROUP BY ALL
),
daily AS (SELECT city, daily_date AS day, max_temp AS daily_max, min_temp AS daily_min FROM stg_daily_weather)
SELECT city, day, coalesce(n, 0) AS hours, hourly_max, hourly_min, daily_max, daily_min, CASE
    WHEN coalesce(n, 0) = 0 THEN 'no_hourly'
    WHEN daily_max IS NULL OR daily_min IS NULL THEN 'no_daily'
    WHEN n < 24 THEN 'partial'
    WHEN round(abs(hourly_max - daily_max), 6) > 2 OR round(abs(hourly_min - daily_min), 6) > 2 THEN 'mismatch'
    ELSE 'ok' END AS verdict
FROM hourly FULL JOIN daily USING (city, day)
WHERE city <> '' AND day IS NOT NULL
