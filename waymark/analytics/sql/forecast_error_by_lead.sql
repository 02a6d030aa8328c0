-- Forecast errors per city and days of lead.
-- uses: hourly_elements, hourly_observations
WITH
issues AS (
    SELECT last(payload_id ORDER BY ingested_at, payload_id) AS payload_id
    FROM judged_blocks
    WHERE block = 'hourly' AND reason IS NULL
    GROUP BY trim(city, ' '), ingested_at::DATE
),
forecasts AS (
    SELECT trim(city, ' ') AS city, date AS hour, ingested_at, temp
    FROM hourly_elements JOIN issues USING (payload_id)
    QUALIFY place = max(place) OVER (PARTITION BY payload_id, date)
)
SELECT city, (observed_at::DATE - ingested_at::DATE)::INT AS lead_days, count(*) AS pairs,
    avg(temp - observed) AS bias, avg(abs(temp - observed)) AS mae, sqrt(avg(pow(temp - observed, 2))) AS rmse
FROM forecasts JOIN hourly_observations USING (city, hour)
WHERE temp IS NOT NULL AND ingested_at < observed_at
GROUP BY city, lead_days
