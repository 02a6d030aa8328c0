-- The bronze rows that landing appends, without ids.
-- uses: due_answers
SELECT city, lat AS latitude, lon AS longitude, answered_at AS ingested_at,
    if(feed = 'weather', 'forecast-api', 'places-api') AS source, body AS raw_data
FROM due_answers
WHERE status = 200 AND successes = 1
