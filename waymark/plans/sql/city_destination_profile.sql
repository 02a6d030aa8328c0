-- One profile per city.
-- uses: stg_daily_weather, stg_current_weather, stg_landmarks, stg_restaurants
WITH
forecast AS (SELECT DISTINCT ON (city) * FROM stg_daily_weather ORDER BY city, daily_date DESC NULLS LAST),
sights AS (SELECT city, count(*) AS n FROM stg_landmarks GROUP BY city),
dining AS (SELECT city, count(*) AS n FROM stg_restaurants GROUP BY city)
SELECT city, daily_date, max_temp AS daily_max_temp_c, min_temp AS daily_min_temp_c, max_wind_speed,
    temperature AS current_temp_c, humidity AS current_humidity_pct,
    coalesce(sights.n, 0) AS landmark_count, coalesce(dining.n, 0) AS restaurant_count,
    TIMESTAMP '{run_time}' AS profile_built_at
FROM forecast FULL JOIN sights USING (city) FULL JOIN dining USING (city) LEFT JOIN stg_current_weather USING (city)
WHERE city <> ''
