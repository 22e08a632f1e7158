-- Users whose mailing or billing address id is also another user's mailing or
-- billing address id.
WITH links AS (
    SELECT id AS user_id, mailing_address AS address_id FROM patron WHERE mailing_address IS NOT NULL
    UNION
    SELECT id, billing_address FROM patron WHERE billing_address IS NOT NULL
)
SELECT DISTINCT a.user_id
FROM links a JOIN links b ON a.address_id = b.address_id AND a.user_id <> b.user_id
