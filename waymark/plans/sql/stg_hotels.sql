-- All listings ranked, then the latest per name and position.
-- uses: cleaned_hotels
SELECT *, final_price - base_price AS total_taxes,
    row_number() OVER (ORDER BY weighted_score DESC, hotel_id) AS recommended_rank
FROM cleaned_hotels
QUALIFY row_number() OVER (
    PARTITION BY lower(hotel_name), latitude, longitude ORDER BY ingested_at DESC NULLS LAST, hotel_id DESC) = 1
