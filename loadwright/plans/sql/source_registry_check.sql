WITH s AS (
  SELECT source_database_name AS d, source_schema_name AS s, source_table_name AS t FROM source_registry
  UNION SELECT primary_source_database_name, primary_source_schema_name, primary_source_table_name FROM etl_task
  UNION SELECT source_database_name, source_schema_name, source_table_name FROM load_requests
)
SELECT s.d AS source_database_name, s.s AS source_schema_name, s.t AS source_table_name,
       EXISTS (SELECT 1 FROM source_registry r WHERE r.source_database_name IS NOT DISTINCT FROM s.d AND r.source_schema_name IS NOT DISTINCT FROM s.s AND r.source_table_name IS NOT DISTINCT FROM s.t) AS in_registry,
       (SELECT arg_max(is_active, source_id) FROM source_registry r WHERE r.source_database_name IS NOT DISTINCT FROM s.d AND r.source_schema_name IS NOT DISTINCT FROM s.s AND r.source_table_name IS NOT DISTINCT FROM s.t) AS is_active,
       (SELECT COUNT(*) FROM etl_task e WHERE e.primary_source_database_name IS NOT DISTINCT FROM s.d AND e.primary_source_schema_name IS NOT DISTINCT FROM s.s AND e.primary_source_table_name IS NOT DISTINCT FROM s.t) AS ledger_runs,
       (SELECT COUNT(*) FROM etl_task e WHERE e.successful_processing_ind AND e.primary_source_database_name IS NOT DISTINCT FROM s.d AND e.primary_source_schema_name IS NOT DISTINCT FROM s.s AND e.primary_source_table_name IS NOT DISTINCT FROM s.t) AS successful_runs,
       (SELECT COUNT(*) FROM load_requests q WHERE q.source_database_name IS NOT DISTINCT FROM s.d AND q.source_schema_name IS NOT DISTINCT FROM s.s AND q.source_table_name IS NOT DISTINCT FROM s.t) AS requests
FROM s
