-- Purge-worklist subjects become inactive with card and addresses cleared.
WITH links AS (
    SELECT id AS user_id, mailing_address AS address_id FROM patron WHERE mailing_address IS NOT NULL
    UNION
    SELECT id, billing_address FROM patron WHERE billing_address IS NOT NULL
),
shared AS (
    SELECT DISTINCT a.user_id FROM links a
    JOIN links b ON a.address_id = b.address_id AND a.user_id <> b.user_id
),
worklist AS (
    SELECT i.bucket, i.target_user AS src_usr, CAST(1 AS BIGINT) AS dest_usr
    FROM user_bucket_item i JOIN user_bucket b ON i.bucket = b.id
    WHERE starts_with(b.name, 'Purge Eligible - ')
      AND NOT EXISTS (SELECT 1 FROM shared s WHERE s.user_id = i.target_user)
),
subjects AS (
    SELECT DISTINCT w.src_usr, w.dest_usr FROM worklist w
    WHERE EXISTS (SELECT 1 FROM patron p WHERE p.id = w.src_usr AND p.profile IS NOT NULL)
)
SELECT p.id,
       CASE WHEN s.src_usr IS NULL THEN p.active ELSE FALSE END AS active,
       CASE WHEN s.src_usr IS NULL THEN p.card END AS card,
       CASE WHEN s.src_usr IS NULL THEN p.mailing_address END AS mailing_address,
       CASE WHEN s.src_usr IS NULL THEN p.billing_address END AS billing_address
FROM patron p LEFT JOIN subjects s ON s.src_usr = p.id
