-- One row per element of each usable hourly block.
-- uses: judged_blocks
WITH zipped AS (
    SELECT payload_id, city, ingested_at,
        unnest(range(json_array_length(content, '$.time')::BIGINT)) AS place,
        unnest(TRY_CAST(content -> 'time' AS TIMESTAMP[])) AS date,
        unnest(TRY_CAST(content -> 'temperature_2m' AS DOUBLE[])) AS temp,
        unnest(TRY_CAST(content -> 'relative_humidity_2m' AS DOUBLE[])) AS humidity,
        unnest(TRY_CAST(content -> 'rain' AS DOUBLE[])) AS rain,
        unnest(TRY_CAST(content -> 'showers' AS DOUBLE[])) AS showers,
        unnest(TRY_CAST(content -> 'snowfall' AS DOUBLE[])) AS snowfall,
        unnest(TRY_CAST(content -> 'visibility' AS DOUBLE[])) AS visibility,
        unnest(TRY_CAST(content -> 'wind_speed_10m' AS DOUBLE[])) AS wind_speed,
        unnest(TRY_CAST(content -> 'weather_code' AS DOUBLE[])) AS weather_code
    FROM judged_blocks
    WHERE block = 'hourly' AND reason IS NULL
)
SELECT (ingested_at, payload_id, place) AS arrival, * REPLACE (
    trunc(humidity)::INT AS humidity,
    rain <> 0 AS rain,
    showers <> 0 AS showers,
    snowfall <> 0 AS snowfall,
    trunc(visibility)::INT AS visibility,
    trunc(weather_code)::INT AS weather_code)
FROM zipped
WHERE place IS NOT NULL
