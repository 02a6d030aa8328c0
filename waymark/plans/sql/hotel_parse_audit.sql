-- Misread prices and review counts.
-- uses: cleaned_hotels
WITH prices AS (
    SELECT *, regexp_replace(raw_text, '[^0-9.]', '', 'g') AS residue,
        regexp_full_match(residue, '\.?|.*\..*\..*') AS unreadable
    FROM (
        SELECT id AS hotel_id, unnest(['final_price', 'base_price']) AS field,
            unnest([rate_per_night_lowest, rate_per_night_before_taxes_and_fees]) AS raw_text
        FROM bronze_hotels)
)
SELECT hotel_id, field, if(unreadable, 'unreadable', 'leading_dot') AS issue, raw_text,
    if(unreadable, 0, TRY_CAST(residue AS DOUBLE)) AS value_used
FROM prices
WHERE unreadable OR residue LIKE '.%'
UNION ALL
SELECT id, 'reviews', 'unreadable', reviews, 0
FROM bronze_hotels
WHERE NOT regexp_full_match(reviews, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    OR isinf(TRY_CAST(reviews AS DOUBLE))
UNION ALL
SELECT hotel_id, 'total_taxes', if(final_price < base_price, 'negative', 'whole_price'), NULL, final_price - base_price
FROM cleaned_hotels
WHERE final_price < base_price OR (base_price = 0 AND final_price > 0)
