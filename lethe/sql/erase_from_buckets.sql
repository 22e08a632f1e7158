-- Outcome per purge-bucket member: blocked by a shared address, unknown, rejected by the reference check, or erased.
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
),
owned AS (
    SELECT s.src_usr, a.id AS address_id FROM subjects s JOIN patron_address a ON a.usr = s.src_usr
),
violations AS (
    SELECT o.src_usr, 'patron' AS child_table, 'mailing_address' AS child_column, o.address_id AS parent_key
    FROM owned o JOIN patron p ON p.mailing_address = o.address_id AND p.id <> o.src_usr
    UNION
    SELECT o.src_usr, 'patron', 'billing_address', o.address_id
    FROM owned o JOIN patron p ON p.billing_address = o.address_id AND p.id <> o.src_usr
    UNION
    SELECT o.src_usr, 'patron_address', 'replaces', o.address_id
    FROM owned o JOIN patron_address q ON q.replaces = o.address_id AND q.usr <> o.src_usr
),
members AS (
    SELECT DISTINCT i.target_user AS user_id
    FROM user_bucket_item i JOIN user_bucket b ON i.bucket = b.id
    WHERE starts_with(b.name, 'Purge Eligible - ')
)
SELECT m.user_id,
       CASE WHEN m.user_id IN (SELECT user_id FROM shared) THEN 'blocked_address'
            WHEN NOT EXISTS (SELECT 1 FROM patron p WHERE p.id = m.user_id AND p.profile IS NOT NULL)
                 THEN 'unknown'
            WHEN m.user_id IN (SELECT src_usr FROM violations) THEN 'rejected_reference'
            ELSE 'erased' END AS outcome
FROM members m
