-- The unusable blocks.
-- uses: judged_blocks
SELECT block, payload_id, city, reason FROM judged_blocks WHERE reason IS NOT NULL
