-- The latest row per city and landmark name, numbered within its category.
WITH latest AS (
    SELECT id AS landmark_id, trim(landmark_name, ' ') AS landmark_name, upper(trim(city, ' ')) AS city,
        category, address, latitude, longitude, ingested_at
    FROM silver_landmarks
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(city, ' ')), trim(landmark_name, ' ')
        ORDER BY ingested_at DESC NULLS LAST, id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY city, coalesce(category, '') ORDER BY landmark_id) AS rank_in_category
FROM latest
