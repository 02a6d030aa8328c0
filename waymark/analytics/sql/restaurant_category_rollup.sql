-- Cuisine counts, shares and ranks at three levels.
-- uses: stg_restaurants
WITH
labelled AS (
    SELECT coalesce(nullif(city, ''), 'unknown') AS city, coalesce(nullif(area, ''), 'unknown') AS area,
        coalesce(nullif(lower(category), ''), 'unknown') AS category
    FROM stg_restaurants
),
counts AS (
    SELECT 'area' AS level, city, area, category, count(*) AS restaurants FROM labelled GROUP BY city, area, category
    UNION ALL SELECT 'city', city, NULL, category, count(*) FROM labelled GROUP BY city, category
    UNION ALL SELECT 'all', NULL, NULL, category, count(*) FROM labelled GROUP BY category
)
SELECT *, restaurants / sum(restaurants) OVER (PARTITION BY level, city, area) AS share,
    (rank() OVER (PARTITION BY level, city, area ORDER BY restaurants DESC))::INT AS category_rank
FROM counts
