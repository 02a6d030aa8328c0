-- The listed city that most restaurants of each unknown spelling lie near.
-- uses: stg_restaurants
WITH
known(name) AS (SELECT city FROM city_locations UNION ALL SELECT alias FROM city_aliases),
unmatched AS (
    SELECT restaurant_row_id, city AS spelling, latitude, longitude
    FROM stg_restaurants ANTI JOIN known ON lower(city) = lower(trim(name, ' '))
    WHERE city <> ''
),
pairs AS (
    SELECT restaurant_row_id, spelling, city,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS metres
    FROM unmatched JOIN city_locations ON latitude BETWEEN lat - 0.4 AND lat + 0.4
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
ballots AS (
    SELECT spelling, first(city ORDER BY metres, city) AS city
    FROM pairs
    WHERE metres <= 40000
    GROUP BY spelling, restaurant_row_id
),
winners AS (
    SELECT spelling, city AS suggested_city, count(*) AS n FROM ballots GROUP BY spelling, city
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY n DESC, city) = 1
)
SELECT spelling, count(*) AS restaurants, suggested_city, coalesce(n, 0) AS votes
FROM unmatched LEFT JOIN winners USING (spelling)
GROUP BY ALL
