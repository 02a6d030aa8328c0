-- The nearest landmark with the name that each hotel advertises.
-- uses: stg_hotels, stg_landmarks
WITH
pairs AS (
    SELECT hotel_id, landmark_id,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM (SELECT * FROM stg_hotels WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS a
    JOIN (SELECT * FROM stg_landmarks WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS b
        ON lower(nearby_places) = lower(landmark_name)
),
closest AS (
    SELECT DISTINCT ON (hotel_id) * FROM pairs WHERE distance_m <= 40000 ORDER BY hotel_id, distance_m, landmark_id
)
SELECT hotel_id, nearby_places AS nearby_place, landmark_id, distance_m
FROM stg_hotels LEFT JOIN closest USING (hotel_id)
WHERE nearby_places <> ''
