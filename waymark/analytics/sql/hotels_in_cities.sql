-- The staged hotels that have a city.
-- uses: hotel_city_assignment
SELECT stg_hotels.*, city FROM stg_hotels JOIN hotel_city_assignment USING (hotel_id) WHERE city IS NOT NULL
