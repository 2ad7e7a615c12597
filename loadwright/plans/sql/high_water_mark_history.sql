SELECT primary_source_database_name, primary_source_schema_name, primary_source_table_name, task_key, execution_stop_date,
       cdc_max_date AS mark, previous_mark, COALESCE(cdc_max_date < previous_mark, false) AS moved_back
FROM (
  SELECT *, lag(cdc_max_date) OVER (PARTITION BY primary_source_database_name, primary_source_schema_name, primary_source_table_name
                                    ORDER BY execution_stop_date, task_key) AS previous_mark
  FROM etl_task WHERE successful_processing_ind AND execution_stop_date IS NOT NULL
)
