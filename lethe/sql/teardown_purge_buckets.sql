-- Item rows removed with each purge bucket, empty buckets included.
SELECT b.id AS bucket_id, COUNT(i.id) AS items_removed
FROM user_bucket b LEFT JOIN user_bucket_item i ON i.bucket = b.id
WHERE starts_with(b.name, 'Purge Eligible - ')
GROUP BY b.id
