-- One row per element of each usable daily block.
-- uses: judged_blocks
WITH zipped AS (
    SELECT payload_id, city, ingested_at,
        unnest(range(json_array_length(content, '$.time')::BIGINT)) AS place,
        unnest(TRY_CAST(content -> 'time' AS DATE[])) AS date,
        unnest(TRY_CAST(content -> 'temperature_2m_max' AS DOUBLE[])) AS temp_max,
        unnest(TRY_CAST(content -> 'temperature_2m_min' AS DOUBLE[])) AS temp_min,
        unnest(TRY_CAST(content -> 'wind_speed_10m_max' AS DOUBLE[])) AS wind_speed_max,
        unnest(TRY_CAST(content -> 'weather_code' AS DOUBLE[])) AS weather_code,
        unnest(TRY_CAST(content -> 'rain_sum' AS DOUBLE[])) AS rain_sum,
        unnest(TRY_CAST(content -> 'showers_sum' AS DOUBLE[])) AS showers_sum,
        unnest(TRY_CAST(content -> 'snowfall_sum' AS DOUBLE[])) AS snowfall_sum,
        unnest(TRY_CAST(content -> 'daylight_duration' AS DOUBLE[])) AS daylight_duration,
        unnest(TRY_CAST(content -> 'sunset' AS TIMESTAMP[])) AS sunset
    FROM judged_blocks
    WHERE block = 'daily' AND reason IS NULL
)
SELECT (ingested_at, payload_id, place) AS arrival, * REPLACE (
    trunc(weather_code)::INT AS weather_code)
FROM zipped
WHERE place IS NOT NULL
