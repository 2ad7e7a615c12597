SELECT request_id, problem FROM (
  SELECT request_id, 'unresolved_destination' AS problem FROM load_requests
   WHERE NOT COALESCE(destination_database_name = 'EDW' AND destination_schema_name = 'CORE' AND destination_table_name = 'FACT_TIME_ENTRY', false)
  UNION ALL
  SELECT request_id, 'unregistered_source' FROM load_requests q
   WHERE NOT EXISTS (SELECT 1 FROM source_registry r WHERE r.source_database_name = q.source_database_name AND r.source_schema_name = q.source_schema_name AND r.source_table_name = q.source_table_name)
  UNION ALL
  SELECT request_id, 'ambiguous_full_load_ind' FROM load_requests WHERE full_load_ind IS NULL OR full_load_ind NOT IN ('N', 'Y')
  UNION ALL
  SELECT request_id, 'non_numeric_cdc_type' FROM load_requests WHERE cdc_type IS NULL OR NOT regexp_full_match(cdc_type, '[0-9]+')
  UNION ALL
  SELECT request_id, 'unknown_source_type' FROM load_requests WHERE source_type IS NULL OR source_type NOT IN ('Table', 'View', 'File', 'Master')
)
