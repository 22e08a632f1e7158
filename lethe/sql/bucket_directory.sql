-- Purge buckets of known libraries with the library's name.
SELECT o.name AS library_name, b.id AS bucket_id
FROM user_bucket b JOIN org_unit o ON b.owning_lib = o.id
WHERE starts_with(b.name, 'Purge Eligible - ')
ORDER BY library_name
