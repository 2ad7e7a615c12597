SELECT primary_source_database_name, primary_source_schema_name, primary_source_table_name,
       task_key, cdc_min_date, cdc_max_date, sys_change_version_start, successful_processing_ind
FROM (
  SELECT *, row_number() OVER (PARTITION BY primary_source_database_name, primary_source_schema_name, primary_source_table_name
                               ORDER BY task_key DESC) AS rn
  FROM etl_task
) WHERE rn = 1
