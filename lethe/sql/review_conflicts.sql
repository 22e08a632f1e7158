-- Purge-bucket pairs with both 'add' and 'remove' decisions, counted by kind.
WITH pb AS (SELECT id FROM user_bucket WHERE starts_with(name, 'Purge Eligible - '))
SELECT r.bucket AS bucket_id, r.target_user,
       COUNT(*) FILTER (WHERE r.decision = 'add') AS adds,
       COUNT(*) FILTER (WHERE r.decision = 'remove') AS removes
FROM bucket_review r JOIN pb ON r.bucket = pb.id
GROUP BY r.bucket, r.target_user
HAVING COUNT(*) FILTER (WHERE r.decision = 'add') > 0 AND COUNT(*) FILTER (WHERE r.decision = 'remove') > 0
