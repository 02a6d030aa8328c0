-- Distinct answers by feed, 20-minute window and outcome.
SELECT feed, time_bucket(INTERVAL 20 MINUTE, answered_at) AS window_start,
    count(*) AS answers,
    count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS transport_errors,
    answers - succeeded - throttled - transport_errors AS other_failures,
    (answers - succeeded) / answers AS failure_rate
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
GROUP BY feed, window_start
