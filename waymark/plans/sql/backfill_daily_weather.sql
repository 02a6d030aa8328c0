-- The last forecast to arrive per city and date.
-- uses: daily_elements
SELECT city, date, temp_max, temp_min, wind_speed_max, weather_code, ingested_at,
    rain_sum, showers_sum, snowfall_sum, daylight_duration, sunset
FROM daily_elements
QUALIFY arrival = max(arrival) OVER (PARTITION BY city, date)
