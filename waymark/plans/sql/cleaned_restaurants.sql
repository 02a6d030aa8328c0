-- Every restaurant listing, with its text trimmed.
SELECT
    id AS restaurant_row_id,
    resturantid AS restaurant_source_id,
    trim(restaurant_name, ' ') AS restaurant_name,
    trim(category, ' ') AS category,
    trim(city, ' ') AS city,
    trim(area, ' ') AS area,
    longitude,
    latitude,
    make_timestamp((ingested_at // 1000 - (ingested_at % 1000 < 0)::INT)::BIGINT) AS ingested_at
FROM bronze_restaurants
