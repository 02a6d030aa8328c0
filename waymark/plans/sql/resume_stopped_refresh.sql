-- Each refreshed table's rows per city.
-- uses: refreshed_rows
SELECT table_name, city, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
    max(ingested_at) AS last_ingested_at
FROM refreshed_rows
GROUP BY table_name, city
