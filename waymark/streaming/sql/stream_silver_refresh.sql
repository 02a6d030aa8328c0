-- The daily table once every payload has arrived.
-- uses: refreshed_daily
SELECT * EXCLUDE (id) FROM refreshed_daily
