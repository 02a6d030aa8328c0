-- The last observation per city and ingest day.
-- uses: current_elements
SELECT city, date, temperature, is_day, rain, snowfall, showers, weather_code, wind_speed, humidity,
    precipitation, ingested_at::DATE AS ingested_at, payload_id
FROM current_elements
QUALIFY arrival = max(arrival) OVER (PARTITION BY city, ingested_at::DATE)
