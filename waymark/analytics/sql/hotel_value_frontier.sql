-- The hotels that none in their city beats on both price and score.
-- uses: hotels_in_cities
WITH candidates AS (SELECT * FROM hotels_in_cities WHERE final_price >= 1 AND weighted_score > 0)
SELECT city, hotel_id, hotel_name, final_price, weighted_score
FROM candidates AS own
WHERE NOT EXISTS (
    SELECT 1 FROM candidates AS rival
    WHERE rival.city = own.city AND rival.final_price <= own.final_price AND rival.weighted_score >= own.weighted_score
        AND (rival.final_price < own.final_price OR rival.weighted_score > own.weighted_score))
