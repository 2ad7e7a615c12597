SELECT DISTINCT c.source_database_name, c.source_schema_name, c.source_table_name, c.record_id, c.sys_change_version,
       c.sys_change_operation, c.changed_at, c.captured_at, c.payload
FROM source_changes c
JOIN ({{last_successful_runs}}) m
  ON m.primary_source_database_name = c.source_database_name AND m.primary_source_schema_name = c.source_schema_name
 AND m.primary_source_table_name = c.source_table_name
WHERE c.changed_at <= m.cdc_max_date
  AND NOT EXISTS (
    SELECT 1 FROM etl_task r
    WHERE r.successful_processing_ind AND r.execution_stop_date IS NOT NULL
      AND r.primary_source_database_name = c.source_database_name AND r.primary_source_schema_name = c.source_schema_name
      AND r.primary_source_table_name = c.source_table_name
      AND r.cdc_min_date < c.changed_at AND c.changed_at <= r.cdc_max_date AND c.captured_at <= r.cdc_max_date)
