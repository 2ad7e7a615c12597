SELECT c.source_database_name, c.source_schema_name, c.source_table_name, c.sys_change_version, c.record_id,
       c.sys_change_operation, c.changed_at, c.payload
FROM source_changes c
LEFT JOIN ({{last_successful_runs}}) m
  ON m.primary_source_database_name = c.source_database_name AND m.primary_source_schema_name = c.source_schema_name
 AND m.primary_source_table_name = c.source_table_name
WHERE c.changed_at > COALESCE(m.cdc_max_date, TIMESTAMP '1900-01-01') AND c.changed_at <= TIMESTAMP '2021-01-01'
