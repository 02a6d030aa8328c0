-- When each feed first landed per city and day.
-- uses: stored_payloads
SELECT city, day AS ingest_day,
    min(ingested_at) FILTER (feed = 'weather') AS weather_at,
    min(ingested_at) FILTER (feed = 'landmarks') AS landmarks_at,
    if(count(DISTINCT feed) = 2, 'ready', min(feed) || '_only') AS state,
    if(state = 'ready', greatest(weather_at, landmarks_at), NULL) AS ready_at
FROM stored_payloads
WHERE city IS NOT NULL AND day IS NOT NULL
GROUP BY city, day
