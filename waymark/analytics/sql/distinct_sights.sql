-- One row per landmark name and valid position.
-- uses: stg_landmarks
SELECT min(landmark_id) AS landmark_id, latitude, longitude
FROM stg_landmarks
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY landmark_name, latitude, longitude
