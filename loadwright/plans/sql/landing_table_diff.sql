WITH c AS (
  SELECT table_name, column_name, bool_or(snapshot_name = 'deployed') AS old, bool_or(snapshot_name = 'discovered') AS new
  FROM catalog_snapshots WHERE snapshot_name IN ('deployed', 'discovered') GROUP BY table_name, column_name
)
SELECT table_name, CASE WHEN NOT bool_or(old) THEN 'added' WHEN NOT bool_or(new) THEN 'dropped' ELSE 'changed' END AS status,
       COALESCE(list(column_name ORDER BY column_name) FILTER (WHERE NOT old), []) AS added_columns,
       COALESCE(list(column_name ORDER BY column_name) FILTER (WHERE NOT new), []) AS dropped_columns
FROM c GROUP BY table_name HAVING bool_or(old <> new)
