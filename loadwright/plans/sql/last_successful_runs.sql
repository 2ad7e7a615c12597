SELECT primary_source_database_name, primary_source_schema_name, primary_source_table_name,
       task_key, execution_stop_date, cdc_max_date, sys_change_version_end
FROM (
  SELECT *, row_number() OVER (PARTITION BY primary_source_database_name, primary_source_schema_name, primary_source_table_name
                               ORDER BY execution_stop_date DESC, task_key DESC) AS rn
  FROM etl_task WHERE successful_processing_ind AND execution_stop_date IS NOT NULL
) WHERE rn = 1
