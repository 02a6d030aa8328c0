-- One row per place of each usable results block.
-- uses: judged_blocks
WITH places AS (
    SELECT *, unnest(json_extract(content, '$[*]')) AS result,
        unnest(range(json_array_length(content)::BIGINT)) AS place
    FROM judged_blocks
    WHERE block = 'results' AND reason IS NULL
)
SELECT (ingested_at, payload_id, place) AS arrival, payload_id, city,
    (result ->> '$.score')::DOUBLE AS score,
    (result ->> '$.dist')::DOUBLE AS distance,
    (result ->> '$.position.lat')::DOUBLE AS latitude,
    (result ->> '$.position.lon')::DOUBLE AS longitude,
    result ->> '$.address.freeformAddress' AS address,
    result ->> '$.poi.categories[0]' AS category,
    result ->> '$.poi.name' AS landmark_name,
    ingested_at
FROM places
