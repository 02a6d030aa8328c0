-- One row per usable current block.
-- uses: judged_blocks
SELECT (ingested_at, payload_id) AS arrival, payload_id, city, ingested_at,
    (content ->> 'time')::TIMESTAMP AS date,
    (content ->> 'temperature_2m')::DOUBLE AS temperature,
    (content ->> 'is_day')::DOUBLE <> 0 AS is_day,
    (content ->> 'rain')::DOUBLE <> 0 AS rain,
    (content ->> 'snowfall')::DOUBLE <> 0 AS snowfall,
    (content ->> 'showers')::DOUBLE <> 0 AS showers,
    trunc((content ->> 'weather_code')::DOUBLE)::INT AS weather_code,
    (content ->> 'wind_speed_10m')::DOUBLE AS wind_speed,
    (content ->> 'relative_humidity_2m')::DOUBLE AS humidity,
    (content ->> 'precipitation')::DOUBLE <> 0 AS precipitation
FROM judged_blocks
WHERE block = 'current' AND reason IS NULL
