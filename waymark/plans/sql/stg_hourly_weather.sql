-- The latest forecast per city and hour.
-- uses: typed_hourly
SELECT id AS hourly_weather_id, trim(city, ' ') AS city, date, temp, humidity::DOUBLE AS humidity,
    rain, showers, snowfall, ingested_at
FROM typed_hourly
QUALIFY row_number() OVER (
    PARTITION BY trim(city, ' '), date ORDER BY ingested_at DESC NULLS LAST, id DESC) = 1
