-- The rows of all four silver tables after a refresh, and whether each is new.
-- uses: refreshed_daily, refreshed_hourly, refreshed_current, refreshed_landmarks
SELECT * FROM (
    SELECT 'silver_daily', city, ingested_at, id NOT IN (SELECT id FROM silver_daily) FROM refreshed_daily
    UNION ALL
    SELECT 'silver_hourly', city, ingested_at, id NOT IN (SELECT id FROM silver_hourly) FROM refreshed_hourly
    UNION ALL
    SELECT 'silver_current', city, ingested_at, id NOT IN (SELECT id FROM silver_current) FROM refreshed_current
    UNION ALL
    SELECT 'silver_landmarks', city, ingested_at, id NOT IN (SELECT id FROM silver_landmarks) FROM refreshed_landmarks
) AS refreshed(table_name, city, ingested_at, is_new)
