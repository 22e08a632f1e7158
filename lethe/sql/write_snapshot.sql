-- Row count and sum of the first column of each stored library table.
SELECT 'org_unit' AS table_name, COUNT(*) AS row_count, CAST(SUM(id) AS DECIMAL(38,0)) AS id_sum FROM org_unit
UNION ALL SELECT 'grp_tree', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM grp_tree
UNION ALL SELECT 'ident_type', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM ident_type
UNION ALL SELECT 'patron', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM patron
UNION ALL SELECT 'patron_address', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM patron_address
UNION ALL SELECT 'asset_copy', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM asset_copy
UNION ALL SELECT 'circulation', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM circulation
UNION ALL SELECT 'hold_request', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM hold_request
UNION ALL SELECT 'billable_xact', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM billable_xact
UNION ALL SELECT 'user_bucket', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM user_bucket
UNION ALL SELECT 'user_bucket_item', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM user_bucket_item
UNION ALL SELECT 'bucket_review', COUNT(*), CAST(SUM(id) AS DECIMAL(38,0)) FROM bucket_review
