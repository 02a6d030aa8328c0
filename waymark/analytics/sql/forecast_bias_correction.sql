-- The least-squares line from forecast to observation per city.
-- uses: stg_hourly_weather, hourly_observations
WITH
paired AS (
    SELECT city, temp, observed
    FROM (SELECT city, date AS hour, temp FROM stg_hourly_weather) JOIN hourly_observations USING (city, hour)
    WHERE temp IS NOT NULL
),
fits AS (
    SELECT city, regr_slope(observed, temp) AS slope, regr_intercept(observed, temp) AS intercept
    FROM paired
    GROUP BY city
    HAVING count(*) >= 5 AND count(DISTINCT temp) >= 2
)
SELECT city, count(*) AS pairs, slope, intercept, sqrt(avg(pow(temp - observed, 2))) AS rmse_before,
    sqrt(avg(pow(intercept + slope * temp - observed, 2))) AS rmse_after
FROM paired JOIN fits USING (city)
GROUP BY ALL
