-- Every block of every payload, with the reason why it is unusable, or null.
-- uses: payload_objects
WITH
rules(feed, block, required) AS (VALUES
    ('weather', 'daily', ['time', 'temperature_2m_max', 'temperature_2m_min', 'wind_speed_10m_max', 'weather_code']),
    ('weather', 'hourly', ['time', 'temperature_2m', 'relative_humidity_2m', 'rain', 'showers', 'snowfall',
        'visibility', 'wind_speed_10m', 'weather_code']),
    ('weather', 'current', ['time', 'temperature_2m', 'is_day', 'rain', 'snowfall', 'showers', 'weather_code',
        'wind_speed_10m', 'relative_humidity_2m', 'precipitation']),
    ('landmarks', 'results', [])
),
blocks AS (
    SELECT block, payload_id, city, ingested_at, required, object IS NULL AS not_json,
        json_extract(object, '$.' || block) AS content
    FROM payload_objects JOIN rules USING (feed)
),
members AS (
    SELECT block, payload_id, key, json_extract(content, '$.' || key) AS member,
        json_array_length(content, '$.time') AS times,
        CASE WHEN block = 'current' THEN [member] ELSE json_extract(member, '$[*]') END AS items
    FROM (SELECT *, unnest(required) AS key FROM blocks WHERE json_type(content) = 'OBJECT')
),
places AS (
    SELECT block, payload_id, unnest(json_extract(content, '$[*]')) AS place FROM blocks WHERE block = 'results'
),
faults(block, payload_id, missing, short, bad) AS (
    SELECT block, payload_id, member IS NULL,
        block <> 'current' AND json_type(member) = 'ARRAY' AND len(items) < times,
        (block <> 'current' AND json_type(member) <> 'ARRAY') OR list_bool_or([CASE
            WHEN key = 'time' THEN NOT regexp_full_match(item::VARCHAR, '"\d{4}-\d\d-\d\d' ||
                if(block = 'daily', '"', 'T([01]\d|2[0-3]):\d\d"')) OR TRY_CAST(item ->> '$' AS TIMESTAMP) IS NULL
            WHEN json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN abs(TRY_CAST(item AS DOUBLE)) > 2e9
            ELSE json_type(item) <> 'NULL' END FOR item IN items])
    FROM members
    UNION ALL
    SELECT block, payload_id,
        NOT list_bool_and(json_exists(place, ['$.poi.name', '$.address', '$.position.lat', '$.position.lon'])),
        false,
        json_type(place, '$.address') <> 'OBJECT'
            OR json_type(place, '$.poi.categories') NOT IN ('ARRAY', 'NULL')
            OR NOT list_has_all(['VARCHAR'], json_type(place, '$.poi.categories[*]'))
            OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(place, ['$.poi.name', '$.address.freeformAddress']))
            OR NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                json_type(place, ['$.position.lat', '$.position.lon', '$.dist', '$.score']))
    FROM places
),
verdicts AS (SELECT block, payload_id, bool_or(COLUMNS('missing|short|bad')) FROM faults GROUP BY block, payload_id)
SELECT block, payload_id, city, ingested_at, content, CASE
    WHEN city IS NULL OR ingested_at IS NULL THEN 'no_origin'
    WHEN not_json THEN 'not_json'
    WHEN content IS NULL OR missing THEN 'missing_key'
    WHEN short THEN 'short_array'
    WHEN bad OR json_type(content) <> if(block = 'results', 'ARRAY', 'OBJECT') THEN 'bad_value' END AS reason
FROM blocks LEFT JOIN verdicts USING (block, payload_id)
