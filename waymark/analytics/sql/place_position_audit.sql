-- Places with missing, impossible, swapped or far-off coordinates.
-- uses: stg_hotels, stg_restaurants, stg_landmarks
WITH
aliases AS (
    SELECT lower(trim(alias, ' ')) AS spelling, min(lower(trim(city, ' '))) AS target
    FROM city_aliases
    WHERE trim(alias, ' ') <> '' AND trim(city, ' ') <> ''
    GROUP BY spelling
),
homes AS (
    SELECT coalesce(target, lower(trim(city, ' '))) AS city_key, lat, lon
    FROM city_locations LEFT JOIN aliases ON spelling = lower(trim(city, ' '))
    WHERE city_key <> ''
),
places(kind, place_id, city, latitude, longitude) AS (
    SELECT 'hotel', hotel_id, NULL, latitude, longitude FROM stg_hotels
    UNION ALL SELECT 'restaurant', restaurant_row_id, city, latitude, longitude FROM stg_restaurants
    UNION ALL SELECT 'landmark', landmark_id, city, latitude, longitude FROM stg_landmarks
),
measured AS (
    SELECT kind, place_id, latitude, longitude,
        min(2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2))))))
            FILTER (lat IS NOT NULL) AS as_given,
        min(2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - longitude) / 2), 2)
            + cos(radians(longitude)) * cos(radians(lat)) * pow(sin(radians(lon - latitude) / 2), 2))))))
            FILTER (lat IS NOT NULL) AS exchanged
    FROM places
    LEFT JOIN aliases ON spelling = lower(city)
    LEFT JOIN homes ON city_key = coalesce(target, lower(city))
    GROUP BY ALL
)
SELECT kind, place_id,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
        WHEN latitude = 0 AND longitude = 0 THEN 'zero'
        WHEN as_given > 40000 THEN if(abs(longitude) <= 90 AND exchanged <= 40000, 'swapped', 'far')
    END AS issue,
    latitude, longitude, if(issue IN ('swapped', 'far'), as_given, NULL) AS distance_m
FROM measured
WHERE issue IS NOT NULL
