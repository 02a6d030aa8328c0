-- Landmarks last seen before their city's latest search.
-- uses: stg_landmarks
SELECT landmark_id, city, landmark_name, ingested_at::DATE AS last_seen,
    max(ingested_at::DATE) OVER (PARTITION BY city) AS city_last_fetch,
    (city_last_fetch - last_seen)::INT AS days_stale
FROM stg_landmarks
WHERE city <> ''
QUALIFY days_stale > 0
