-- The size of each model.
-- uses: stg_hourly_weather, stg_hotels, city_destination_profile
SELECT * FROM (
    SELECT 'silver_layer', 'stg_current_weather', count(*), 13, count(DISTINCT city) FROM stg_current_weather
    UNION ALL
    SELECT 'silver_layer', 'stg_daily_weather', count(*), 7, count(DISTINCT city) FROM stg_daily_weather
    UNION ALL
    SELECT 'silver_layer', 'stg_hourly_weather', count(*), 9, count(DISTINCT city) FROM stg_hourly_weather
    UNION ALL
    SELECT 'silver_layer', 'stg_landmarks', count(*), 9, count(DISTINCT city) FROM stg_landmarks
    UNION ALL
    SELECT 'silver_layer', 'stg_hotels', count(*), 17, NULL FROM stg_hotels
    UNION ALL
    SELECT 'silver_layer', 'stg_restaurants', count(*), 9, count(DISTINCT city) FROM stg_restaurants
    UNION ALL
    SELECT 'gold_layer', 'city_destination_profile', count(*), 10, count(DISTINCT city) FROM city_destination_profile
) AS models(layer, model, row_count, column_count, city_count)
