-- Every ancestor of each node in both forests, at its smallest distance.
WITH RECURSIVE nodes AS (
    SELECT 'grp_tree' AS hierarchy, id, parent FROM grp_tree
    UNION ALL
    SELECT 'org_unit', id, parent_ou FROM org_unit
),
walk(hierarchy, id, cur, cur_parent, distance) AS (
    SELECT hierarchy, id, id, parent, 0 FROM nodes
    UNION ALL
    SELECT w.hierarchy, w.id, n.id, n.parent, w.distance + 1
    FROM walk w JOIN nodes n ON n.hierarchy = w.hierarchy AND n.id = w.cur_parent
    WHERE w.distance < (SELECT COUNT(*) FROM nodes)
)
SELECT hierarchy, id, cur AS ancestor_id, CAST(MIN(distance) AS INTEGER) AS distance
FROM walk GROUP BY hierarchy, id, cur
