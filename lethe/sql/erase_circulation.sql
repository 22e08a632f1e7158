-- Loans of purge-worklist subjects deleted; staff references to them handed to the stand-in.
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
SELECT c.id, c.usr, c.target_copy, c.circ_lib,
       COALESCE(s1.dest_usr, c.circ_staff) AS circ_staff,
       COALESCE(s2.dest_usr, c.checkin_staff) AS checkin_staff,
       c.xact_start, c.due_date, c.checkin_time, c.xact_finish, c.stop_fines, c.renewal_remaining
FROM circulation c
LEFT JOIN subjects s1 ON s1.src_usr = c.circ_staff
LEFT JOIN subjects s2 ON s2.src_usr = c.checkin_staff
WHERE c.usr IS NULL OR c.usr NOT IN (SELECT src_usr FROM subjects)
