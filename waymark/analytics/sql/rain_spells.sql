-- Unbroken runs of wet hours.
-- uses: stg_hourly_weather
WITH
wet AS (
    SELECT *, date_diff('hour', lag(date) OVER (PARTITION BY city ORDER BY date), date) - 1 AS pause
    FROM stg_hourly_weather
    WHERE city <> '' AND date = date_trunc('hour', date) AND (rain OR showers OR snowfall)
),
spells AS (SELECT *, count(*) FILTER (pause > 0) OVER (PARTITION BY city ORDER BY date) AS spell FROM wet)
SELECT city, min(date) AS spell_start, max(date) AS spell_end, count(*) AS hours,
    count(*) FILTER (snowfall) AS snow_hours, min(temp) AS min_temp, first(pause ORDER BY date) AS hours_since_previous
FROM spells
GROUP BY city, spell
