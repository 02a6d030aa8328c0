-- How many payloads have each key path.
-- uses: payload_objects
WITH
used AS (SELECT *, count(*) OVER (PARTITION BY feed) AS total FROM payload_objects WHERE object IS NOT NULL),
members AS (SELECT * EXCLUDE (object), unnest(map_entries(object::MAP(VARCHAR, JSON))) AS member FROM used),
paths AS (
    SELECT DISTINCT * EXCLUDE (member),
        unnest(list_append([member.key || '.' || name FOR name IN json_keys(member.value)], member.key)) AS key_path
    FROM members
)
SELECT feed, key_path, count(*) AS payloads, count(*) / total AS share,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM paths
GROUP BY feed, key_path, total
