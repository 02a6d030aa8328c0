-- City profiles with spellings merged.
-- uses: stg_daily_weather, stg_current_weather, stg_landmarks, stg_restaurants
WITH
aliases AS (
    SELECT lower(trim(alias, ' ')) AS spelling, min(lower(trim(city, ' '))) AS target
    FROM city_aliases
    WHERE trim(alias, ' ') <> '' AND trim(city, ' ') <> ''
    GROUP BY spelling
),
forecast AS (
    SELECT DISTINCT ON (city_key) coalesce(target, lower(city)) AS city_key, *
    FROM stg_daily_weather LEFT JOIN aliases ON spelling = lower(city)
    ORDER BY city_key, daily_date DESC NULLS LAST, ingested_at DESC NULLS LAST, daily_id DESC
),
conditions AS (
    SELECT DISTINCT ON (city_key) coalesce(target, lower(city)) AS city_key, *
    FROM stg_current_weather LEFT JOIN aliases ON spelling = lower(city)
    ORDER BY city_key, ingested_at DESC NULLS LAST, current_weather_id DESC
),
sights AS (
    SELECT coalesce(target, lower(city)) AS city_key, count(DISTINCT [landmark_name]) AS n
    FROM stg_landmarks LEFT JOIN aliases ON spelling = lower(city)
    GROUP BY city_key
),
dining AS (
    SELECT coalesce(target, lower(city)) AS city_key, count(DISTINCT [restaurant_source_id]) AS n
    FROM stg_restaurants LEFT JOIN aliases ON spelling = lower(city)
    GROUP BY city_key
)
SELECT city_key, daily_date, max_temp AS daily_max_temp_c, min_temp AS daily_min_temp_c,
    temperature AS current_temp_c, coalesce(sights.n, 0) AS landmark_count, coalesce(dining.n, 0) AS restaurant_count
FROM forecast FULL JOIN sights USING (city_key) FULL JOIN dining USING (city_key) LEFT JOIN conditions USING (city_key)
WHERE city_key <> ''
