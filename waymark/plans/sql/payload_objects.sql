-- Every payload with its JSON object, or null if its text is not one.
-- uses: stored_payloads
SELECT feed, id AS payload_id, city, ingested_at,
    CASE WHEN json_valid(raw_data) THEN if(json_type(raw_data) = 'OBJECT', raw_data::JSON, NULL) END AS object
FROM stored_payloads
