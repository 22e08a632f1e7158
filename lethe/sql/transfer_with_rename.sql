-- Buckets of purge-worklist subjects go to the stand-in as '<name> (<subject id>)'
-- plus the fewest trailing spaces that give a name the stand-in does not hold,
-- earlier ids first; NULL names stay NULL.
WITH links AS (
    SELECT id AS user_id, mailing_address AS address_id FROM patron WHERE mailing_address IS NOT NULL
    UNION
    SELECT id, billing_address FROM patron WHERE billing_address IS NOT NULL
),
shared AS (
    SELECT DISTINCT a.user_id FROM links a
    JOIN links b ON a.address_id = b.address_id AND a.user_id <> b.user_id
),
worklist AS (
    SELECT i.bucket, i.target_user AS src_usr, CAST(1 AS BIGINT) AS dest_usr
    FROM user_bucket_item i JOIN user_bucket b ON i.bucket = b.id
    WHERE starts_with(b.name, 'Purge Eligible - ')
      AND NOT EXISTS (SELECT 1 FROM shared s WHERE s.user_id = i.target_user)
),
subjects AS (
    SELECT DISTINCT w.src_usr, w.dest_usr FROM worklist w
    WHERE EXISTS (SELECT 1 FROM patron p WHERE p.id = w.src_usr AND p.profile IS NOT NULL)
),
moving AS (
    SELECT b.id, s.dest_usr, b.name || ' (' || CAST(b.owner AS VARCHAR) || ')' AS base
    FROM user_bucket b JOIN subjects s ON b.owner = s.src_usr
),
ranked AS (
    SELECT m.*, CASE WHEN base IS NOT NULL
                     THEN ROW_NUMBER() OVER (PARTITION BY dest_usr, base ORDER BY id) END AS n
    FROM moving m
),
held AS (
    SELECT b.owner AS dest_usr, rtrim(b.name) AS base,
           list(DISTINCT length(b.name) - length(rtrim(b.name))) AS taken
    FROM user_bucket b
    WHERE b.name IS NOT NULL AND b.owner IN (SELECT dest_usr FROM subjects)
    GROUP BY b.owner, rtrim(b.name)
),
renamed AS (
    SELECT r.id, r.dest_usr,
           r.base || repeat(' ', CAST(list_extract(list_filter(
               range(0, r.n + len(COALESCE(h.taken, []))),
               lambda x: NOT list_contains(COALESCE(h.taken, []), x)), r.n) AS INTEGER)) AS name
    FROM ranked r LEFT JOIN held h ON h.dest_usr = r.dest_usr AND h.base = r.base
)
SELECT b.id, COALESCE(r.dest_usr, b.owner) AS owner,
       CASE WHEN r.id IS NULL THEN b.name ELSE r.name END AS name
FROM user_bucket b LEFT JOIN renamed r ON r.id = b.id
