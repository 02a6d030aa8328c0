-- The hourly table with both time texts read.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(date, '[0-9]+') THEN make_timestamp(TRY_CAST(date AS BIGINT) // 1000)
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?')
            THEN TRY_CAST(date AS TIMESTAMP)
    END AS date,
    CASE
        WHEN regexp_full_match(ingested_at, '[0-9]+') THEN make_timestamp(TRY_CAST(ingested_at AS BIGINT) // 1000)
        WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?')
            THEN TRY_CAST(ingested_at AS TIMESTAMP)
    END AS ingested_at)
FROM silver_hourly
