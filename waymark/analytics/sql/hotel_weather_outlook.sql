-- The coming week's weather per hotel.
-- uses: hotel_city_assignment, stg_daily_weather, stg_current_weather
SELECT hotel_id, placed.city, final_price, count(daily_date) AS forecast_days,
    max(max_temp) AS week_high, min(min_temp) AS week_low, max(max_wind_speed) AS week_max_wind,
    temperature AS current_temp_c
FROM stg_hotels JOIN hotel_city_assignment AS placed USING (hotel_id)
LEFT JOIN stg_current_weather AS conditions ON conditions.city = trim(placed.city, ' ')
LEFT JOIN stg_daily_weather AS daily
    ON daily.city = trim(placed.city, ' ') AND daily_date BETWEEN DATE '{today}' AND DATE '{today}' + 6
GROUP BY ALL
