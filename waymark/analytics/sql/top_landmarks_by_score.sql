-- The three best-scored landmarks per city and category.
-- uses: stg_landmarks
WITH scored AS (
    SELECT staged.* REPLACE (coalesce(staged.category, '') AS category), score, distance
    FROM stg_landmarks AS staged JOIN silver_landmarks ON id = landmark_id
)
SELECT city, category,
    (row_number() OVER (PARTITION BY city, category
        ORDER BY score DESC NULLS LAST, distance NULLS LAST, landmark_id))::INT AS score_rank,
    landmark_id, landmark_name, score, distance
FROM scored
WHERE city <> '' AND landmark_name <> ''
QUALIFY score_rank <= 3
