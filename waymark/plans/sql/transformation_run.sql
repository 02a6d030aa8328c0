-- What a refresh reads, deletes and appends.
-- uses: refreshed_rows
WITH
targets(table_name, block, rows_before) AS (
    SELECT 'silver_daily', 'daily', count(*) FROM silver_daily
    UNION ALL SELECT 'silver_hourly', 'hourly', count(*) FROM silver_hourly
    UNION ALL SELECT 'silver_current', 'current', count(*) FROM silver_current
    UNION ALL SELECT 'silver_landmarks', 'results', count(*) FROM silver_landmarks
),
recent AS (
    SELECT block, count(*) AS seen, count(reason) AS unusable
    FROM judged_blocks
    WHERE ingested_at >= TIMESTAMP '{run_time}' - INTERVAL 1 DAY
    GROUP BY block
),
outcome AS (SELECT table_name, count(*) AS total, count(*) FILTER (is_new) AS added FROM refreshed_rows GROUP BY 1)
SELECT table_name, coalesce(seen, 0) AS payloads_read, coalesce(unusable, 0) AS payloads_rejected, rows_before,
    rows_before - coalesce(total - added, 0) AS rows_deleted,
    coalesce(added, 0) AS rows_appended, coalesce(total, 0) AS rows_after
FROM targets LEFT JOIN recent USING (block) LEFT JOIN outcome USING (table_name)
