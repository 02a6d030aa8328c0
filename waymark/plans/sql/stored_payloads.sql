-- The payloads of both feeds.
SELECT 'weather' AS feed, *, ingested_at::DATE AS day FROM bronze_weather
UNION ALL
SELECT 'landmarks', *, ingested_at::DATE FROM bronze_landmarks
