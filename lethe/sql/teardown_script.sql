-- One delete statement per purge bucket.
SELECT id AS bucket_id, 'DELETE FROM container.user_bucket WHERE id = ' || CAST(id AS VARCHAR) || ';'
       AS delete_bucket_statement
FROM user_bucket WHERE starts_with(name, 'Purge Eligible - ')
