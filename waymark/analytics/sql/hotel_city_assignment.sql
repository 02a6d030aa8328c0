-- The nearest listed city within 40 km of each hotel.
-- uses: stg_hotels
WITH
pairs AS (
    SELECT hotel_id, city,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS distance_m
    FROM stg_hotels JOIN city_locations ON latitude BETWEEN lat - 0.4 AND lat + 0.4
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
closest AS (SELECT DISTINCT ON (hotel_id) * FROM pairs WHERE distance_m <= 40000 ORDER BY hotel_id, distance_m, city)
SELECT hotel_id, hotel_name, city, distance_m FROM stg_hotels LEFT JOIN closest USING (hotel_id)
