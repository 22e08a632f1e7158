-- Items naming an unknown bucket or user, or repeating an earlier item's pair.
SELECT i.id AS item_id, 'unknown_bucket' AS anomaly FROM user_bucket_item i
WHERE NOT EXISTS (SELECT 1 FROM user_bucket b WHERE b.id = i.bucket)
UNION ALL
SELECT i.id, 'unknown_user' FROM user_bucket_item i
WHERE NOT EXISTS (SELECT 1 FROM patron p WHERE p.id = i.target_user)
UNION ALL
SELECT i.id, 'repeat' FROM user_bucket_item i
WHERE EXISTS (SELECT 1 FROM user_bucket_item j
              WHERE j.bucket = i.bucket AND j.target_user = i.target_user AND j.id < i.id)
