-- The latest forecast per city and date.
SELECT id AS daily_id, trim(city, ' ') AS city, date AS daily_date, temp_max AS max_temp, temp_min AS min_temp,
    wind_speed_max AS max_wind_speed, ingested_at
FROM silver_daily
QUALIFY row_number() OVER (
    PARTITION BY trim(city, ' '), date ORDER BY ingested_at DESC NULLS LAST, id DESC) = 1
