-- Item rows and distinct users of every purge bucket, empty ones included.
SELECT b.id AS bucket_id, b.owning_lib, o.name AS library_name,
       COUNT(i.id) AS item_rows, COUNT(DISTINCT i.target_user) AS distinct_users
FROM user_bucket b
LEFT JOIN org_unit o ON b.owning_lib = o.id
LEFT JOIN user_bucket_item i ON i.bucket = b.id
WHERE starts_with(b.name, 'Purge Eligible - ')
GROUP BY b.id, b.owning_lib, o.name
