-- The size, columns and ingest times of each published copy.
-- uses: cleaned_hotels, cleaned_restaurants, cleaned_current, typed_hourly
SELECT * FROM (
    SELECT 'Bronze_hotel_data', count(*),
        (SELECT upper(string_agg(column_name, ',')) FROM (DESCRIBE bronze_hotels)),
        count(*) - count(ingested_at), min(ingested_at), max(ingested_at)
    FROM cleaned_hotels
    UNION ALL
    SELECT 'Bronze_restaurant_data', count(*),
        (SELECT upper(string_agg(column_name, ',')) FROM (DESCRIBE bronze_restaurants)),
        count(*) - count(ingested_at), min(ingested_at), max(ingested_at)
    FROM cleaned_restaurants
    UNION ALL
    SELECT 'Silver_famous_landmark_data', count(*),
        (SELECT upper(string_agg(column_name, ',')) FROM (DESCRIBE silver_landmarks)),
        count(*) - count(ingested_at), min(ingested_at), max(ingested_at)
    FROM silver_landmarks
    UNION ALL
    SELECT 'Bronze_current_weather_data', count(*),
        (SELECT upper(string_agg(column_name, ',')) FROM (DESCRIBE silver_current)),
        count(*) - count(ingested_at), min(ingested_at), max(ingested_at)
    FROM cleaned_current
    UNION ALL
    SELECT 'Bronze_daily_weather_data', count(*),
        (SELECT upper(string_agg(column_name, ',')) FROM (DESCRIBE silver_daily)),
        count(*) - count(ingested_at), min(ingested_at), max(ingested_at)
    FROM silver_daily
    UNION ALL
    SELECT 'Bronze_hourly_weather_data', count(*),
        (SELECT upper(string_agg(column_name, ',')) FROM (DESCRIBE silver_hourly)),
        count(*) - count(ingested_at), min(ingested_at), max(ingested_at)
    FROM typed_hourly
) AS copies(target_table, row_count, column_names, null_times, first_ingested_at, last_ingested_at)
