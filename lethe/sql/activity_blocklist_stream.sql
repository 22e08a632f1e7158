-- Patrons with a loan finish or hold request strictly after their library's
-- cutoff (as of 2027-01-01 UTC), with the latest such time.
WITH cutoffs AS (
    SELECT p.id AS patron_id,
           CASE WHEN o.shortname = 'ROCKVL' THEN TIMESTAMPTZ '2019-01-01 00:00:00+00'
                ELSE TIMESTAMPTZ '2022-01-01 00:00:00+00' END AS cutoff
    FROM patron p JOIN org_unit o ON p.home_ou = o.id
),
activity AS (
    SELECT usr, xact_finish AS at FROM circulation
    UNION ALL
    SELECT usr, request_time FROM hold_request
)
SELECT c.patron_id, MAX(a.at) AS last_activity
FROM cutoffs c JOIN activity a ON a.usr = c.patron_id AND a.at > c.cutoff
GROUP BY c.patron_id
