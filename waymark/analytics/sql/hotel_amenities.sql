-- The distinct amenities of each staged hotel.
-- uses: stg_hotels
SELECT hotel_id, final_price, list_distinct(
    [nullif(lower(trim(item, ' ')), '') FOR item IN string_split(coalesce(listed.amenities, ''), ',')]) AS items
FROM stg_hotels JOIN bronze_hotels AS listed ON id = hotel_id
