-- Per reviewed purge bucket: distinct users removed, and distinct users added
-- without also being removed.
WITH pb AS (SELECT id, owning_lib FROM user_bucket WHERE starts_with(name, 'Purge Eligible - ')),
dec AS (SELECT DISTINCT r.bucket, r.target_user, r.decision FROM bucket_review r JOIN pb ON r.bucket = pb.id)
SELECT pb.id AS bucket_id, pb.owning_lib,
       COUNT(DISTINCT d.target_user) FILTER (WHERE d.decision = 'remove') AS removed_users,
       COUNT(DISTINCT d.target_user) FILTER (
           WHERE d.decision = 'add'
             AND NOT EXISTS (SELECT 1 FROM dec x WHERE x.bucket = d.bucket
                             AND x.target_user = d.target_user AND x.decision = 'remove')) AS added_users
FROM pb JOIN dec d ON d.bucket = pb.id
GROUP BY pb.id, pb.owning_lib
