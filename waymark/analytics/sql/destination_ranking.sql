-- Cities ranked by how many others they beat on three measures.
-- uses: city_destination_profile
WITH
measures AS (
    SELECT city, landmark_count, restaurant_count,
        count(*) FILTER (daily_date BETWEEN DATE '{today}' AND DATE '{today}' + 6 AND max_temp BETWEEN 18 AND 30)
            AS mild_days
    FROM (SELECT city, landmark_count, restaurant_count FROM city_destination_profile)
    LEFT JOIN stg_daily_weather USING (city)
    GROUP BY ALL
),
scored AS (
    SELECT *, rank() OVER (ORDER BY landmark_count) + rank() OVER (ORDER BY restaurant_count)
        + rank() OVER (ORDER BY mild_days) - 3 AS points
    FROM measures
)
SELECT *, rank() OVER (ORDER BY points DESC) AS destination_rank FROM scored
