SELECT r.request_id,
       r.full_load_ind IS DISTINCT FROM 'N' AS full_load,
       CASE WHEN r.full_load_ind IS DISTINCT FROM 'N' THEN TIMESTAMP '1900-01-01' ELSE COALESCE(m.cdc_max_date, TIMESTAMP '1900-01-01') END AS cdc_min_date,
       TIMESTAMP '2021-01-01' AS cdc_max_date,
       COALESCE(m.sys_change_version_end, -1) AS sys_change_version_start
FROM load_requests r
LEFT JOIN ({{last_successful_runs}}) m
  ON m.primary_source_database_name = r.source_database_name AND m.primary_source_schema_name = r.source_schema_name
 AND m.primary_source_table_name = r.source_table_name
