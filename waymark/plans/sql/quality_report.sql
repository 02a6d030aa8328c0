-- The outcome of every declared check.
-- uses: stg_hourly_weather, stg_hotels, city_destination_profile
WITH models(model, model_rows, checks) AS (
    SELECT 'stg_current_weather', count(*), MAP {
        'not_null_city': count(*) - count(city),
        'not_null_ingested_at': count(*) - count(ingested_at),
        'unique': (SELECT count(*) FROM (
            SELECT 1 FROM stg_current_weather GROUP BY city HAVING count(city) > 1))}
    FROM stg_current_weather
    UNION ALL
    SELECT 'stg_daily_weather', count(*), MAP {
        'not_null_city': count(*) - count(city),
        'not_null_daily_date': count(*) - count(daily_date),
        'not_null_ingested_at': count(*) - count(ingested_at),
        'unique': (SELECT count(*) FROM (
            SELECT 1 FROM stg_daily_weather GROUP BY city, daily_date HAVING count(*) > 1))}
    FROM stg_daily_weather
    UNION ALL
    SELECT 'stg_hourly_weather', count(*), MAP {
        'not_null_city': count(*) - count(city),
        'not_null_date': count(*) - count(date),
        'not_null_ingested_at': count(*) - count(ingested_at),
        'unique': (SELECT count(*) FROM (
            SELECT 1 FROM stg_hourly_weather GROUP BY city, date HAVING count(*) > 1))}
    FROM stg_hourly_weather
    UNION ALL
    SELECT 'stg_landmarks', count(*), MAP {
        'not_null_landmark_id': count(*) - count(landmark_id),
        'not_null_city': count(*) - count(city),
        'not_null_landmark_name': count(*) - count(landmark_name),
        'not_null_ingested_at': count(*) - count(ingested_at),
        'unique': (SELECT count(*) FROM (
            SELECT 1 FROM stg_landmarks GROUP BY city, landmark_name HAVING count(*) > 1))}
    FROM stg_landmarks
    UNION ALL
    SELECT 'stg_hotels', count(*), MAP {
        'not_null_hotel_id': count(*) - count(hotel_id),
        'not_null_hotel_name': count(*) - count(hotel_name),
        'not_null_latitude': count(*) - count(latitude),
        'not_null_longitude': count(*) - count(longitude),
        'not_null_ingested_at': count(*) - count(ingested_at),
        'unique': (SELECT count(*) FROM (
            SELECT 1 FROM stg_hotels GROUP BY lower(hotel_name), latitude, longitude HAVING count(*) > 1))}
    FROM stg_hotels
    UNION ALL
    SELECT 'stg_restaurants', count(*), MAP {
        'not_null_restaurant_source_id': count(*) - count(restaurant_source_id),
        'not_null_city': count(*) - count(city),
        'not_null_restaurant_name': count(*) - count(restaurant_name),
        'not_null_ingested_at': count(*) - count(ingested_at),
        'unique': (SELECT count(*) FROM (
            SELECT 1 FROM stg_restaurants GROUP BY restaurant_source_id, city HAVING count(*) > 1))}
    FROM stg_restaurants
    UNION ALL
    SELECT 'city_destination_profile', count(*), MAP {
        'not_null_city': count(*) - count(city),
        'unique': (SELECT count(*) FROM (
            SELECT 1 FROM city_destination_profile GROUP BY city HAVING count(city) > 1))}
    FROM city_destination_profile
)
SELECT model, entry.key AS check_name, entry.value AS violations, model_rows, entry.value = 0 AS passed
FROM (SELECT model, model_rows, unnest(map_entries(checks)) AS entry FROM models)
