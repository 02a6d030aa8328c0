-- Stored, missed and doubled days per feed and listed city.
-- uses: stored_payloads
WITH steps AS (SELECT *, day - lag(day) OVER (PARTITION BY feed, city ORDER BY day) AS step FROM stored_payloads)
SELECT feed, city, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_stored,
    coalesce(last_day - first_day + 1 - days_stored, 0) AS days_missed,
    greatest(max(step) - 1, 0) AS longest_gap_days,
    count(day) - days_stored AS surplus_payloads
FROM (SELECT unnest(['weather', 'landmarks']) AS feed, * FROM city_locations)
LEFT JOIN steps USING (feed, city)
GROUP BY feed, city
