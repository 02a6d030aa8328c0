-- Each high against the previous two weeks.
-- uses: stg_daily_weather
WITH highs AS (SELECT * FROM stg_daily_weather WHERE city <> '' AND daily_date IS NOT NULL AND max_temp IS NOT NULL)
SELECT own.city, own.daily_date, own.max_temp,
    count(earlier.max_temp) AS baseline_days,
    avg(earlier.max_temp) AS baseline_mean,
    CASE WHEN baseline_days >= 7 AND count(DISTINCT earlier.max_temp) > 1
        THEN (own.max_temp - baseline_mean) / stddev_samp(earlier.max_temp) END AS z_score,
    coalesce(round(abs(z_score), 6) > 3, false) AS is_anomaly
FROM highs AS own
LEFT JOIN highs AS earlier
    ON earlier.city = own.city AND earlier.daily_date BETWEEN own.daily_date - 14 AND own.daily_date - 1
GROUP BY own.city, own.daily_date, own.max_temp
