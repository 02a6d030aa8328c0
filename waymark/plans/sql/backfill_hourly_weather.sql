-- The last forecast to arrive per city and hour.
-- uses: hourly_elements
SELECT city, date, temp, humidity, rain, showers, snowfall, visibility, wind_speed, weather_code, ingested_at,
    payload_id
FROM hourly_elements
QUALIFY arrival = max(arrival) OVER (PARTITION BY city, date)
