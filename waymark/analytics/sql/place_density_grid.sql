-- Places per map cell at three zoom levels.
-- uses: stg_hotels, stg_restaurants, distinct_sights
WITH places AS (
    SELECT 'hotel' AS kind, latitude, longitude FROM stg_hotels
    UNION ALL SELECT 'restaurant', latitude, longitude FROM stg_restaurants
    UNION ALL SELECT 'landmark', latitude, longitude FROM distinct_sights
)
SELECT cells_per_degree,
    floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x,
    count(*) FILTER (kind = 'hotel') AS hotels,
    count(*) FILTER (kind = 'restaurant') AS restaurants,
    count(*) FILTER (kind = 'landmark') AS landmarks
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM places)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
