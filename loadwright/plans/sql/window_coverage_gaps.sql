SELECT primary_source_database_name, primary_source_schema_name, primary_source_table_name, task_key,
       previous_task_key, previous_cdc_max_date, cdc_min_date,
       CASE WHEN cdc_min_date > previous_cdc_max_date THEN 'gap' ELSE 'overlap' END AS kind
FROM (
  SELECT *, lag(task_key) OVER w AS previous_task_key, lag(cdc_max_date) OVER w AS previous_cdc_max_date
  FROM etl_task WHERE successful_processing_ind
  WINDOW w AS (PARTITION BY primary_source_database_name, primary_source_schema_name, primary_source_table_name ORDER BY cdc_max_date, task_key)
) WHERE previous_task_key IS NOT NULL AND cdc_min_date <> previous_cdc_max_date
