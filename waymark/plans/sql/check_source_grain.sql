-- The keys that several source rows hold.
-- uses: cleaned_current, typed_hourly, cleaned_hotels, cleaned_restaurants
WITH keyed(model, id, ingested_at, first_id) AS (
    SELECT 'stg_current_weather', id, ingested_at, min(id) OVER (PARTITION BY city) FROM cleaned_current
    UNION ALL
    SELECT 'stg_daily_weather', id, ingested_at, min(id) OVER (PARTITION BY trim(city, ' '), date) FROM silver_daily
    UNION ALL
    SELECT 'stg_hourly_weather', id, ingested_at, min(id) OVER (PARTITION BY trim(city, ' '), date) FROM typed_hourly
    UNION ALL
    SELECT 'stg_landmarks', id, ingested_at,
        min(id) OVER (PARTITION BY upper(trim(city, ' ')), trim(landmark_name, ' '))
    FROM silver_landmarks
    UNION ALL
    SELECT 'stg_hotels', hotel_id, ingested_at,
        min(hotel_id) OVER (PARTITION BY lower(hotel_name), latitude, longitude)
    FROM cleaned_hotels
    UNION ALL
    SELECT 'stg_restaurants', restaurant_row_id, ingested_at,
        min(restaurant_row_id) OVER (PARTITION BY restaurant_source_id, city)
    FROM cleaned_restaurants
),
ranked AS (SELECT *, rank() OVER (PARTITION BY model, first_id ORDER BY ingested_at DESC NULLS LAST) AS r FROM keyed)
SELECT model, max(id) FILTER (r = 1) AS kept_id, first_id, count(*) AS row_count, count(*) FILTER (r = 1) AS tied_rows
FROM ranked
GROUP BY model, first_id
HAVING count(*) > 1
