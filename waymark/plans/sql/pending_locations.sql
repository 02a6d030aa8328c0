-- The listed cities without a payload today.
-- uses: stored_payloads
SELECT feed, city, lat, lon,
    max(ingested_at) FILTER (day < DATE '{today}') AS last_ingested_at,
    (DATE '{today}' - last_ingested_at::DATE)::INT AS days_behind
FROM (SELECT unnest(['weather', 'landmarks']) AS feed, * FROM city_locations)
LEFT JOIN stored_payloads USING (feed, city)
GROUP BY feed, city, lat, lon
HAVING count(*) FILTER (day = DATE '{today}') = 0
