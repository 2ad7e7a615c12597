WITH w AS ({{resolve_load_windows}}),
r AS (
  SELECT *, COALESCE(destination_database_name = 'EDW' AND destination_schema_name = 'CORE' AND destination_table_name = 'FACT_TIME_ENTRY', false) AS ok
  FROM load_requests
),
k AS (SELECT *, row_number() OVER (PARTITION BY ok ORDER BY requested_at, request_id) + (SELECT COALESCE(max(task_key), 0) FROM etl_task) AS key FROM r)
SELECT k.request_id, task_name, task_group, CASE WHEN ok THEN key ELSE -1 END AS task_key, cdc_type,
       CASE WHEN ok THEN w.cdc_min_date ELSE TIMESTAMP '1900-01-01' END AS cdc_min_date,
       CASE WHEN ok THEN TIMESTAMP '2021-01-01' ELSE TIMESTAMP '9999-12-31' END AS cdc_max_date,
       CASE WHEN ok THEN w.sys_change_version_start ELSE -1 END AS sys_change_version_start, -1 AS sys_change_version_end,
       sql_container, sql_directory, sql_insert_file_name, source_database_name, source_schema_name, source_table_name, primary_join_keys,
       destination_database_name, destination_schema_name, destination_table_name, destination_object_view_name, source_type, blob_container,
       audit_database_name, CASE WHEN ok THEN 'Success' ELSE 'Failure' END AS status,
       CASE WHEN ok THEN 'None' ELSE 'destination does not resolve: ' || COALESCE(destination_database_name, '(none)') || '.'
            || COALESCE(destination_schema_name, '(none)') || '.' || COALESCE(destination_table_name, '(none)') END AS error_message
FROM k JOIN w USING (request_id)
