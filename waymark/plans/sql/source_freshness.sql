-- The newest row of each published table and of each city in it.
-- uses: cleaned_hotels, cleaned_restaurants, cleaned_current, typed_hourly, publish_tables
WITH
city_rows(target_table, city, ingested_at) AS (
    SELECT 'Bronze_restaurant_data', trim(city, ' '), ingested_at FROM cleaned_restaurants
    UNION ALL SELECT 'Silver_famous_landmark_data', trim(city, ' '), ingested_at FROM silver_landmarks
    UNION ALL SELECT 'Bronze_current_weather_data', trim(city, ' '), ingested_at FROM cleaned_current
    UNION ALL SELECT 'Bronze_daily_weather_data', trim(city, ' '), ingested_at FROM silver_daily
    UNION ALL SELECT 'Bronze_hourly_weather_data', trim(city, ' '), ingested_at FROM typed_hourly
),
newest AS (
    SELECT target_table, 'city' AS scope, city, count(*) AS row_count, max(ingested_at) AS last_ingested_at
    FROM city_rows WHERE city <> '' GROUP BY ALL
    UNION ALL
    SELECT target_table, 'table', NULL, row_count, last_ingested_at FROM publish_tables
)
SELECT *,
    floor((epoch_us(TIMESTAMP '{run_time}') - epoch_us(last_ingested_at)) / 1e6)::BIGINT AS age_seconds,
    coalesce(last_ingested_at + INTERVAL 1 DAY
        < if(target_table = 'Bronze_current_weather_data', TIMESTAMP '{today}', TIMESTAMP '{run_time}'), true) AS stale
FROM newest
