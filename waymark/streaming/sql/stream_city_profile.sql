-- The city profiles once every payload has arrived.
-- uses: daily_elements, landmark_elements, stream_latest_conditions, stg_restaurants
WITH
forecast AS (
    SELECT * REPLACE (trim(city, ' ') AS city) FROM daily_elements
    QUALIFY row_number() OVER (PARTITION BY trim(city, ' ') ORDER BY date DESC, arrival DESC) = 1
),
sights AS (
    SELECT city, count(*) AS n
    FROM (SELECT DISTINCT upper(trim(city, ' ')) AS city, trim(landmark_name, ' ') FROM landmark_elements)
    GROUP BY city
),
dining AS (SELECT city, count(*) AS n FROM stg_restaurants GROUP BY city)
SELECT city, date AS daily_date, temp_max AS daily_max_temp_c, temp_min AS daily_min_temp_c,
    wind_speed_max AS max_wind_speed, temperature AS current_temp_c, humidity AS current_humidity_pct,
    coalesce(sights.n, 0) AS landmark_count, coalesce(dining.n, 0) AS restaurant_count
FROM forecast FULL JOIN sights USING (city) FULL JOIN dining USING (city)
LEFT JOIN stream_latest_conditions USING (city)
WHERE city <> ''
