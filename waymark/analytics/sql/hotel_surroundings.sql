-- Restaurants and sights within walking distance of each hotel.
-- uses: stg_hotels, stg_restaurants, distinct_sights
WITH
hotels AS (SELECT * FROM stg_hotels WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
restaurants AS (SELECT * FROM stg_restaurants WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
dining AS (
    SELECT hotel_id, count(*) AS n, count(DISTINCT nullif(lower(category), '')) AS cuisines
    FROM hotels AS a JOIN restaurants AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 500
    GROUP BY hotel_id
),
walks AS (
    SELECT hotel_id, landmark_id,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
    FROM hotels AS a JOIN distinct_sights AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
),
sights AS (
    SELECT hotel_id, count(*) AS n, first(landmark_id ORDER BY metres, landmark_id) AS nearest_landmark_id,
        min(metres) AS nearest_landmark_m
    FROM walks
    WHERE metres <= 1000
    GROUP BY hotel_id
)
SELECT hotel_id, coalesce(dining.n, 0) AS restaurants_500m, coalesce(cuisines, 0) AS cuisines_500m,
    coalesce(sights.n, 0) AS sights_1km, nearest_landmark_id, nearest_landmark_m
FROM hotels LEFT JOIN dining USING (hotel_id) LEFT JOIN sights USING (hotel_id)
