-- Stored row count and column count of each library table.
SELECT 'org_unit' AS table_name, (SELECT COUNT(*) FROM org_unit) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'org_unit') AS INTEGER) AS column_count
UNION ALL
SELECT 'grp_tree' AS table_name, (SELECT COUNT(*) FROM grp_tree) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'grp_tree') AS INTEGER) AS column_count
UNION ALL
SELECT 'ident_type' AS table_name, (SELECT COUNT(*) FROM ident_type) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'ident_type') AS INTEGER) AS column_count
UNION ALL
SELECT 'patron' AS table_name, (SELECT COUNT(*) FROM patron) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'patron') AS INTEGER) AS column_count
UNION ALL
SELECT 'patron_address' AS table_name, (SELECT COUNT(*) FROM patron_address) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'patron_address') AS INTEGER) AS column_count
UNION ALL
SELECT 'asset_copy' AS table_name, (SELECT COUNT(*) FROM asset_copy) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'asset_copy') AS INTEGER) AS column_count
UNION ALL
SELECT 'circulation' AS table_name, (SELECT COUNT(*) FROM circulation) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'circulation') AS INTEGER) AS column_count
UNION ALL
SELECT 'hold_request' AS table_name, (SELECT COUNT(*) FROM hold_request) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'hold_request') AS INTEGER) AS column_count
UNION ALL
SELECT 'billable_xact' AS table_name, (SELECT COUNT(*) FROM billable_xact) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'billable_xact') AS INTEGER) AS column_count
UNION ALL
SELECT 'user_bucket' AS table_name, (SELECT COUNT(*) FROM user_bucket) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'user_bucket') AS INTEGER) AS column_count
UNION ALL
SELECT 'user_bucket_item' AS table_name, (SELECT COUNT(*) FROM user_bucket_item) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'user_bucket_item') AS INTEGER) AS column_count
UNION ALL
SELECT 'bucket_review' AS table_name, (SELECT COUNT(*) FROM bucket_review) AS row_count,
       CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = 'bucket_review') AS INTEGER) AS column_count
