-- The last sighting per city and name, and the days with one.
-- uses: landmark_elements
SELECT city, score, distance, latitude, longitude, address, category, landmark_name, ingested_at,
    count(DISTINCT ingested_at::DATE) OVER (PARTITION BY city, landmark_name) AS days_seen
FROM landmark_elements
QUALIFY arrival = max(arrival) OVER (PARTITION BY city, landmark_name)
