-- Purge-bucket pairs after review: item pairs plus 'add' pairs, less any pair
-- with a 'remove' decision; added marks pairs that exist only by an addition.
WITH pb AS (SELECT id FROM user_bucket WHERE starts_with(name, 'Purge Eligible - ')),
items AS (SELECT DISTINCT i.bucket, i.target_user FROM user_bucket_item i JOIN pb ON i.bucket = pb.id),
adds AS (SELECT DISTINCT r.bucket, r.target_user FROM bucket_review r JOIN pb ON r.bucket = pb.id
         WHERE r.decision = 'add'),
removes AS (SELECT DISTINCT r.bucket, r.target_user FROM bucket_review r JOIN pb ON r.bucket = pb.id
            WHERE r.decision = 'remove'),
pairs AS (SELECT bucket, target_user FROM items UNION SELECT bucket, target_user FROM adds)
SELECT p.bucket, p.target_user,
       NOT EXISTS (SELECT 1 FROM items i WHERE i.bucket = p.bucket AND i.target_user = p.target_user) AS added
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM removes x WHERE x.bucket = p.bucket AND x.target_user = p.target_user)
