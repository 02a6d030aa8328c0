-- Each city's newest observation.
-- uses: current_elements
SELECT trim(city, ' ') AS city, payload_id, ingested_at, date AS observed_at, temperature, humidity, wind_speed,
    weather_code, is_day, precipitation
FROM current_elements
QUALIFY arrival = max(arrival) OVER (PARTITION BY trim(city, ' '))
