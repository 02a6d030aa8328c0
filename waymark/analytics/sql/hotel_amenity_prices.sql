-- Mean prices with and without each amenity.
-- uses: hotel_amenities
SELECT amenity,
    count(*) FILTER (amenity IN items) AS hotels,
    hotels / count(*) AS share,
    avg(final_price) FILTER (final_price >= 1 AND amenity IN items) AS avg_price_with,
    avg(final_price) FILTER (final_price >= 1 AND amenity NOT IN items) AS avg_price_without
FROM (SELECT DISTINCT unnest(items) AS amenity FROM hotel_amenities), hotel_amenities
GROUP BY amenity
