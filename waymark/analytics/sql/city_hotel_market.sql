-- Supply and prices per city and kind of lodging.
-- uses: hotels_in_cities
SELECT city, coalesce(nullif(lower(type), ''), 'unknown') AS hotel_type,
    count(*) AS hotels,
    count(*) FILTER (final_price >= 1) AS priced_hotels,
    min(final_price) FILTER (final_price >= 1) AS min_price,
    quantile_cont(final_price, 0.5) FILTER (final_price >= 1) AS median_price,
    quantile_cont(final_price, 0.9) FILTER (final_price >= 1) AS p90_price,
    avg(total_taxes / nullif(final_price, 0)) FILTER (base_price >= 1 AND final_price >= base_price) AS avg_tax_share
FROM hotels_in_cities
GROUP BY city, hotel_type
