-- Each city's latest conditions and its means over all observations.
-- uses: cleaned_current
SELECT id AS current_weather_id, city, date AS observed_at, temperature, is_day, rain, snowfall, showers,
    wind_speed, humidity, ingested_at,
    avg(temperature) OVER (PARTITION BY city) AS avg_temperature,
    avg(wind_speed) OVER (PARTITION BY city) AS avg_wind_speed
FROM cleaned_current
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY ingested_at DESC NULLS LAST, id DESC) = 1
