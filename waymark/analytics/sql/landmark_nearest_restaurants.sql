-- The three nearest restaurants within 1 km of each landmark.
-- uses: stg_landmarks, stg_restaurants
WITH walks AS (
    SELECT landmark_id, restaurant_row_id, restaurant_name,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM (SELECT * FROM stg_landmarks WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS a
    JOIN (SELECT * FROM stg_restaurants WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS b
        ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
)
SELECT landmark_id,
    (row_number() OVER (PARTITION BY landmark_id ORDER BY distance_m, restaurant_row_id))::INT AS nearness_rank,
    restaurant_row_id, restaurant_name, distance_m
FROM walks
WHERE distance_m <= 1000
QUALIFY nearness_rank <= 3
