-- Items of the purge bucket with the smallest id, repeats kept, by user id.
WITH chosen AS (SELECT MIN(id) AS id FROM user_bucket WHERE starts_with(name, 'Purge Eligible - '))
SELECT b.id AS bucket_id, b.name AS bucket_name, i.target_user AS user_id
FROM user_bucket b JOIN chosen c ON b.id = c.id JOIN user_bucket_item i ON i.bucket = b.id
ORDER BY user_id
