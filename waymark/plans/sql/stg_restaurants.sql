-- The latest listing per restaurant id and city.
-- uses: cleaned_restaurants
SELECT * FROM cleaned_restaurants
QUALIFY row_number() OVER (
    PARTITION BY restaurant_source_id, city ORDER BY ingested_at DESC NULLS LAST, restaurant_row_id DESC) = 1
