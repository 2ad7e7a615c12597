SELECT c.source_database_name, c.source_schema_name, c.source_table_name, c.record_id, c.sys_change_version,
       c.sys_change_operation, c.changed_at, c.payload
FROM source_changes c
LEFT JOIN ({{last_successful_runs}}) m
  ON m.primary_source_database_name = c.source_database_name AND m.primary_source_schema_name = c.source_schema_name
 AND m.primary_source_table_name = c.source_table_name
WHERE c.sys_change_version > COALESCE(m.sys_change_version_end, -1)
