WITH missed AS (
  SELECT source_database_name, source_schema_name, source_table_name, record_id, count(*) AS missed_changes,
         max(sys_change_version) AS missed_version, arg_max(sys_change_operation, sys_change_version) AS missed_operation
  FROM ({{missed_late_changes}}) GROUP BY ALL
),
loaded AS (
  SELECT source_database_name, source_schema_name, source_table_name, record_id,
         max(sys_change_version) AS loaded_version, arg_max(sys_change_operation, sys_change_version) AS loaded_operation
  FROM source_changes c
  WHERE EXISTS (
    SELECT 1 FROM etl_task r
    WHERE r.successful_processing_ind AND r.execution_stop_date IS NOT NULL
      AND r.primary_source_database_name = c.source_database_name AND r.primary_source_schema_name = c.source_schema_name
      AND r.primary_source_table_name = c.source_table_name
      AND r.cdc_min_date < c.changed_at AND c.changed_at <= r.cdc_max_date AND c.captured_at <= r.cdc_max_date)
  GROUP BY ALL
)
SELECT source_database_name, source_schema_name, source_table_name, record_id, missed_changes, missed_version, loaded_version,
       CASE WHEN loaded_version > missed_version THEN 'none'
            WHEN missed_operation = 'D' THEN CASE WHEN loaded_operation <> 'D' THEN 'delete' ELSE 'none' END
            WHEN loaded_operation <> 'D' THEN 'update' ELSE 'insert' END AS action
FROM missed LEFT JOIN loaded USING (source_database_name, source_schema_name, source_table_name, record_id)
