-- The failed tries per feed, city and day.
-- uses: due_answers
SELECT feed, city, day,
    count(*) FILTER (successes = 0) AS failed_tries,
    count(*) FILTER (successes = 0 AND status IS NULL) AS transport_errors,
    last(status ORDER BY answered_at, response_id) FILTER (successes = 0) AS last_status,
    min(answered_at) AS first_failed_at,
    max(successes) > 0 AS recovered
FROM due_answers
GROUP BY feed, city, day
HAVING failed_tries > 0
