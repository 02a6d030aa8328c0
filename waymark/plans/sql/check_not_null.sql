-- The staged rows with a null in a required column.
-- uses: stg_daily_weather, stg_current_weather, stg_landmarks, stg_restaurants, stg_hourly_weather, stg_hotels
SELECT * FROM (
    SELECT 'stg_current_weather', unnest([
        if(city IS NULL, 'city', NULL),
        if(ingested_at IS NULL, 'ingested_at', NULL)]), current_weather_id
    FROM stg_current_weather
    UNION ALL
    SELECT 'stg_daily_weather', unnest([
        if(city IS NULL, 'city', NULL),
        if(daily_date IS NULL, 'daily_date', NULL),
        if(ingested_at IS NULL, 'ingested_at', NULL)]), daily_id
    FROM stg_daily_weather
    UNION ALL
    SELECT 'stg_hourly_weather', unnest([
        if(city IS NULL, 'city', NULL),
        if(date IS NULL, 'date', NULL),
        if(ingested_at IS NULL, 'ingested_at', NULL)]), hourly_weather_id
    FROM stg_hourly_weather
    UNION ALL
    SELECT 'stg_landmarks', unnest([
        if(landmark_id IS NULL, 'landmark_id', NULL),
        if(city IS NULL, 'city', NULL),
        if(landmark_name IS NULL, 'landmark_name', NULL),
        if(ingested_at IS NULL, 'ingested_at', NULL)]), landmark_id
    FROM stg_landmarks
    UNION ALL
    SELECT 'stg_hotels', unnest([
        if(hotel_id IS NULL, 'hotel_id', NULL),
        if(hotel_name IS NULL, 'hotel_name', NULL),
        if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL),
        if(ingested_at IS NULL, 'ingested_at', NULL)]), hotel_id
    FROM stg_hotels
    UNION ALL
    SELECT 'stg_restaurants', unnest([
        if(restaurant_source_id IS NULL, 'restaurant_source_id', NULL),
        if(city IS NULL, 'city', NULL),
        if(restaurant_name IS NULL, 'restaurant_name', NULL),
        if(ingested_at IS NULL, 'ingested_at', NULL)]), restaurant_row_id
    FROM stg_restaurants
) AS nulls_found(model, column_name, row_id)
WHERE column_name IS NOT NULL
