-- The distinct answers for listed cities on days not yet stored, and the successes up to each.
-- uses: stored_payloads
WITH answers AS (SELECT DISTINCT *, answered_at::DATE AS day FROM api_responses WHERE feed IN ('weather', 'landmarks'))
SELECT *, count(*) FILTER (status = 200)
    OVER (PARTITION BY feed, city, day ORDER BY answered_at, response_id) AS successes
FROM answers JOIN city_locations USING (city) ANTI JOIN stored_payloads USING (feed, city, day)
