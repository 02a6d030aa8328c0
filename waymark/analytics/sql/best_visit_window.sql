-- Each city's best three days in a row.
-- uses: stg_hourly_weather
WITH
coming AS (
    SELECT *, date::DATE AS day, (rain OR showers OR snowfall) IS TRUE AS wet
    FROM stg_hourly_weather
    WHERE city <> '' AND date >= DATE '{today}'
),
stays AS (SELECT *, day - unnest([0, 1, 2]) AS start_day FROM coming)
SELECT city, start_day, start_day + 2 AS end_day,
    count(*) FILTER (NOT wet AND hour(date) BETWEEN 8 AND 19 AND temp BETWEEN 18 AND 28) AS pleasant_hours,
    count(*) FILTER (wet) AS wet_hours,
    count(*) AS known_hours
FROM stays
GROUP BY city, start_day
HAVING count(DISTINCT day) = 3
QUALIFY row_number() OVER (PARTITION BY city ORDER BY pleasant_hours DESC, wet_hours, start_day) = 1
