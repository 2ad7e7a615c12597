WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY sys_change_version DESC) AS rn
    FROM source_changes WHERE source_database_name = 'OPSHUB' AND source_schema_name = 'dbo' AND source_table_name = 'time_entries'
  ) WHERE rn = 1
),
d AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY time_entry_id ORDER BY updated_at DESC, etl_task_key DESC NULLS LAST) AS rk FROM time_entries
  ) WHERE rk = 1 AND NOT is_deleted
),
j AS (
  SELECT s.record_id, s.sys_change_version, s.sys_change_operation = 'D' AS deleted, d.time_entry_id IS NOT NULL AS live,
         d.billable IS NOT DISTINCT FROM TRY_CAST(s.payload ->> '$.billable' AS boolean) AS same_billable,
         d.time_in_minutes IS NOT DISTINCT FROM TRY_CAST(s.payload ->> '$.time_in_minutes' AS int) AS same_minutes,
         d.workspace_id IS NOT DISTINCT FROM TRY_CAST(s.payload ->> '$.workspace_id' AS bigint) AS same_workspace
  FROM s LEFT JOIN d ON d.time_entry_id = s.record_id
),
g AS (
  SELECT record_id, any_value(sys_change_version) AS sys_change_version, any_value(deleted) AS deleted, any_value(live) AS live,
         list_filter([CASE WHEN NOT bool_or(same_billable) THEN 'billable' END, CASE WHEN NOT bool_or(same_minutes) THEN 'time_in_minutes' END,
                      CASE WHEN NOT bool_or(same_workspace) THEN 'workspace_id' END], lambda x: x IS NOT NULL) AS differing
  FROM j GROUP BY record_id
)
SELECT record_id AS time_entry_id,
       CASE WHEN NOT deleted AND NOT live THEN 'missing' WHEN deleted AND live THEN 'undeleted' ELSE 'different' END AS problem,
       CASE WHEN NOT deleted AND live THEN differing ELSE [] END AS differing_fields, sys_change_version
FROM g WHERE (NOT deleted AND NOT live) OR (deleted AND live) OR (NOT deleted AND live AND len(differing) > 0)
