-- Every observation, with its city trimmed.
SELECT * REPLACE (trim(city, ' ') AS city, ingested_at::TIMESTAMP AS ingested_at) FROM silver_current
