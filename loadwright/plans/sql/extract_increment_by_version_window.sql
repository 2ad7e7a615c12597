WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY primary_source_database_name, primary_source_schema_name, primary_source_table_name
                                 ORDER BY task_key DESC) AS rn FROM etl_task
  ) WHERE rn = 1
),
u AS (
  SELECT r.*, COALESCE(r.sys_change_version_end, (
    SELECT max(c.sys_change_version) FROM source_changes c
    WHERE c.source_database_name = r.primary_source_database_name AND c.source_schema_name = r.primary_source_schema_name
      AND c.source_table_name = r.primary_source_table_name AND c.captured_at <= r.execution_start_date)) AS upper
  FROM r
)
SELECT u.task_key, c.source_database_name, c.source_schema_name, c.source_table_name, c.record_id, c.sys_change_version,
       c.sys_change_operation, c.changed_at, c.payload
FROM source_changes c
JOIN u ON c.source_database_name = u.primary_source_database_name AND c.source_schema_name = u.primary_source_schema_name
      AND c.source_table_name = u.primary_source_table_name
WHERE c.sys_change_version > u.sys_change_version_start AND c.sys_change_version <= u.upper
