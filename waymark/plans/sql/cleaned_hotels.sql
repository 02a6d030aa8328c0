-- Every hotel listing, cleaned, priced and scored.
SELECT
    id AS hotel_id,
    trim(type, ' ') AS type,
    trim(name, ' ') AS hotel_name,
    coalesce(link, 'unknown') AS link_for_the_hotel,
    latitude,
    longitude,
    coalesce(check_in_time, 'unknown') AS check_in_time,
    coalesce(check_out_time, 'unknown') AS check_out_time,
    coalesce(CASE WHEN regexp_full_match(reviews, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(reviews AS DOUBLE)) THEN reviews::DOUBLE * overall_rating END, 0) AS weighted_score,
    coalesce(trim(replace(amenities, ',', '-'), ' '), 'unknown') AS amenities,
    coalesce(trim(replace(excluded_amenities, ',', '-'), ' '), 'unknown') AS excluded_amenities,
    trim(string_split(nearby_places, ':')[1], ' ') AS nearby_places,
    coalesce(TRY_CAST(regexp_replace(rate_per_night_lowest, '[^0-9.]', '', 'g') AS DOUBLE), 0) AS final_price,
    coalesce(TRY_CAST(regexp_replace(rate_per_night_before_taxes_and_fees, '[^0-9.]', '', 'g') AS DOUBLE), 0)
        AS base_price,
    make_timestamp((ingested_at // 1000 - (ingested_at % 1000 < 0)::INT)::BIGINT) AS ingested_at
FROM bronze_hotels
