-- Each city's ten most recommended hotels.
-- uses: hotels_in_cities
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY recommended_rank))::INT AS city_rank,
    hotel_id, hotel_name, weighted_score, final_price, recommended_rank
FROM hotels_in_cities
QUALIFY city_rank <= 10
