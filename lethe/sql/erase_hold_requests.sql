-- Holds of purge-worklist subjects deleted; requester and staff references handed to the stand-in.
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
SELECT h.id, h.usr, h.request_time,
       COALESCE(s1.dest_usr, h.requestor) AS requestor,
       COALESCE(s2.dest_usr, h.fulfillment_staff) AS fulfillment_staff,
       COALESCE(s3.dest_usr, h.canceled_by) AS canceled_by,
       h.pickup_lib, h.hold_type, h.target, h.fulfillment_time, h.cancel_time, h.expire_time, h.frozen
FROM hold_request h
LEFT JOIN subjects s1 ON s1.src_usr = h.requestor
LEFT JOIN subjects s2 ON s2.src_usr = h.fulfillment_staff
LEFT JOIN subjects s3 ON s3.src_usr = h.canceled_by
WHERE h.usr NOT IN (SELECT src_usr FROM subjects)
