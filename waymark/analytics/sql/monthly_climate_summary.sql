-- Climate figures per city and month.
-- uses: stg_daily_weather
WITH coded AS (
    SELECT staged.*, date_trunc('month', daily_date)::DATE AS month, weather_code,
        count(weather_code) OVER (PARTITION BY staged.city, month, weather_code) AS frequency
    FROM stg_daily_weather AS staged JOIN silver_daily ON id = daily_id
)
SELECT city, month, count(*) AS days, avg(max_temp) AS avg_high, avg(min_temp) AS avg_low,
    max(max_temp) AS record_high, min(min_temp) AS record_low, count(*) FILTER (weather_code >= 51) AS wet_days,
    first(weather_code ORDER BY frequency DESC, weather_code) AS usual_code
FROM coded
WHERE city <> '' AND month IS NOT NULL
GROUP BY city, month
