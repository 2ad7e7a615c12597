SELECT t.task_key,
       CASE WHEN t.source_type = 'Master' THEN 0 ELSE (SELECT COUNT(*) FROM time_entries e WHERE e.etl_task_key = t.task_key) END AS extract_row_count,
       CASE WHEN t.source_type = 'Master' THEN 0 ELSE (SELECT COUNT(*) FROM time_entries) END AS target_final_row_count,
       0 AS max_change_version
FROM etl_task t
WHERE t.destination_database_name = 'EDW' AND t.destination_schema_name = 'CORE' AND t.destination_table_name = 'FACT_TIME_ENTRY'
