SELECT destination_database_name, destination_schema_name, destination_table_name,
       resolved, CASE WHEN resolved THEN (SELECT COUNT(*) FROM time_entries) END AS target_initial_row_count
FROM (
  SELECT DISTINCT destination_database_name, destination_schema_name, destination_table_name,
         COALESCE(destination_database_name = 'EDW' AND destination_schema_name = 'CORE' AND destination_table_name = 'FACT_TIME_ENTRY', false) AS resolved
  FROM load_requests
)
