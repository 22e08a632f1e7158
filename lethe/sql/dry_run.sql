-- Rows each erasure rule would change for the guarded purge-worklist subjects, counted on the input.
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
guarded AS (SELECT src_usr FROM subjects WHERE src_usr NOT IN (SELECT src_usr FROM violations))
SELECT 'circulation' AS table_name, 'delete' AS action, 'usr' AS column_name,
       (SELECT COUNT(*) FROM circulation WHERE usr IN (SELECT src_usr FROM guarded)) AS rows_affected
UNION ALL SELECT 'circulation', 'reassign', 'circ_staff',
       (SELECT COUNT(*) FROM circulation WHERE circ_staff IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'circulation', 'reassign', 'checkin_staff',
       (SELECT COUNT(*) FROM circulation WHERE checkin_staff IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'hold_request', 'delete', 'usr',
       (SELECT COUNT(*) FROM hold_request WHERE usr IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'hold_request', 'reassign', 'fulfillment_staff',
       (SELECT COUNT(*) FROM hold_request WHERE fulfillment_staff IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'hold_request', 'reassign', 'requestor',
       (SELECT COUNT(*) FROM hold_request WHERE requestor IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'hold_request', 'reassign', 'canceled_by',
       (SELECT COUNT(*) FROM hold_request WHERE canceled_by IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'billable_xact', 'delete', 'usr',
       (SELECT COUNT(*) FROM billable_xact WHERE usr IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'asset_copy', 'reassign', 'creator',
       (SELECT COUNT(*) FROM asset_copy WHERE creator IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'asset_copy', 'reassign', 'editor',
       (SELECT COUNT(*) FROM asset_copy WHERE editor IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'patron_address', 'scrub', 'replaces',
       (SELECT COUNT(*) FROM patron_address WHERE usr IN (SELECT src_usr FROM guarded) AND replaces IS NOT NULL)
UNION ALL SELECT 'patron_address', 'delete', 'usr',
       (SELECT COUNT(*) FROM patron_address WHERE usr IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'user_bucket', 'rename', 'owner',
       (SELECT COUNT(*) FROM user_bucket WHERE owner IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'user_bucket_item', 'delete', 'target_user',
       (SELECT COUNT(*) FROM user_bucket_item WHERE target_user IN (SELECT src_usr FROM guarded))
UNION ALL SELECT 'patron', 'scrub', c, (SELECT COUNT(*) FROM patron WHERE id IN (SELECT src_usr FROM guarded))
FROM (VALUES ('active'), ('card'), ('mailing_address'), ('billing_address')) AS v(c)
UNION ALL SELECT 'patron', 'anonymize', 'id',
       (SELECT COUNT(*) FROM patron WHERE id IN (SELECT src_usr FROM guarded))
