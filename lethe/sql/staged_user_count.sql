-- Distinct users in all purge buckets.
SELECT COUNT(DISTINCT i.target_user) AS total_users
FROM user_bucket_item i JOIN user_bucket b ON i.bucket = b.id
WHERE starts_with(b.name, 'Purge Eligible - ')
