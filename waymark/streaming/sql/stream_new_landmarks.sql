-- When and how often each landmark was seen.
-- uses: landmark_elements
SELECT city, landmark_name, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    count(DISTINCT payload_id) AS sightings, first(category ORDER BY arrival) AS first_category
FROM (
    SELECT * REPLACE (upper(trim(city, ' ')) AS city, trim(landmark_name, ' ') AS landmark_name)
    FROM landmark_elements)
WHERE city <> '' AND landmark_name <> ''
GROUP BY city, landmark_name
