-- Retention years and cutoff per library as of 2027-01-01 UTC: 8 years for
-- shortname ROCKVL exactly, 5 for every other library.
SELECT id AS library_id, shortname,
       CAST(CASE WHEN shortname = 'ROCKVL' THEN 8 ELSE 5 END AS INTEGER) AS purge_limit_years,
       CASE WHEN shortname = 'ROCKVL' THEN TIMESTAMPTZ '2019-01-01 00:00:00+00'
            ELSE TIMESTAMPTZ '2022-01-01 00:00:00+00' END AS cutoff
FROM org_unit
