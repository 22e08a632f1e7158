-- Each node's root in the permission-group and library forests, or NULL when
-- its chain of parents meets a missing parent or a cycle.
WITH RECURSIVE nodes AS (
    SELECT 'grp_tree' AS hierarchy, id, parent FROM grp_tree
    UNION ALL
    SELECT 'org_unit', id, parent_ou FROM org_unit
),
walk(hierarchy, id, cur, cur_parent, steps) AS (
    SELECT hierarchy, id, id, parent, 0 FROM nodes
    UNION ALL
    SELECT w.hierarchy, w.id, n.id, n.parent, w.steps + 1
    FROM walk w JOIN nodes n ON n.hierarchy = w.hierarchy AND n.id = w.cur_parent
    WHERE w.steps < (SELECT COUNT(*) FROM nodes)
)
SELECT n.hierarchy, n.id,
       (SELECT MIN(w.cur) FROM walk w
        WHERE w.hierarchy = n.hierarchy AND w.id = n.id AND w.cur_parent IS NULL) AS root_id
FROM nodes n
