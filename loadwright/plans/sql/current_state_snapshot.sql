SELECT source_database_name, source_schema_name, source_table_name, record_id, sys_change_version, sys_change_operation, changed_at, payload
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_database_name, source_schema_name, source_table_name, record_id
                               ORDER BY sys_change_version DESC) AS rn
  FROM source_changes WHERE changed_at <= TIMESTAMP '2021-01-01'
) WHERE rn = 1 AND sys_change_operation <> 'D'
