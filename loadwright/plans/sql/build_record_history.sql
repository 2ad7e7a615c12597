WITH c AS (SELECT DISTINCT * FROM source_changes WHERE changed_at <= TIMESTAMP '2021-01-01'),
n AS (
  SELECT *, lead(changed_at) OVER w AS valid_to, lead(sys_change_version) OVER w IS NULL AS is_current
  FROM c WINDOW w AS (PARTITION BY source_database_name, source_schema_name, source_table_name, record_id ORDER BY sys_change_version)
)
SELECT source_database_name, source_schema_name, source_table_name, record_id, sys_change_version, sys_change_operation, payload,
       changed_at AS valid_from, valid_to, is_current
FROM n WHERE sys_change_operation <> 'D'
