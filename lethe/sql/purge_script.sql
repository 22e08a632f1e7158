-- One erase call per purge-worklist row, repeats kept.
WITH links AS (
    SELECT id AS user_id, mailing_address AS address_id FROM patron WHERE mailing_address IS NOT NULL
    UNION
    SELECT id, billing_address FROM patron WHERE billing_address IS NOT NULL
),
shared AS (
    SELECT DISTINCT a.user_id FROM links a
    JOIN links b ON a.address_id = b.address_id AND a.user_id <> b.user_id
)
SELECT i.target_user AS src_usr,
       'SELECT actor.usr_delete(' || CAST(i.target_user AS VARCHAR) || ', 1);' AS delete_user_statement
FROM user_bucket_item i JOIN user_bucket b ON i.bucket = b.id
WHERE starts_with(b.name, 'Purge Eligible - ')
  AND NOT EXISTS (SELECT 1 FROM shared s WHERE s.user_id = i.target_user)
