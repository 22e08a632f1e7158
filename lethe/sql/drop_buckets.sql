-- Buckets left once every purge bucket is removed.
SELECT id, owner, name, owning_lib FROM user_bucket
WHERE name IS NULL OR NOT starts_with(name, 'Purge Eligible - ')
