WITH active AS (
  SELECT r.*, row_number() OVER (ORDER BY r.source_id) + (SELECT COALESCE(max(task_key), 0) FROM etl_task) AS task_key,
         COALESCE(r.cdc_type = '2', false) AS by_version, m.cdc_max_date, m.sys_change_version_end,
         concat_ws('.', destination_database_name, destination_schema_name, destination_table_name) AS destination
  FROM source_registry r
  LEFT JOIN ({{last_successful_runs}}) m
    ON m.primary_source_database_name = r.source_database_name AND m.primary_source_schema_name = r.source_schema_name
   AND m.primary_source_table_name = r.source_table_name
  WHERE r.is_active
),
appended AS (
  SELECT a.task_key, count(DISTINCT c.sys_change_version) AS n
  FROM active a
  LEFT JOIN source_changes c
    ON c.source_database_name = a.source_database_name AND c.source_schema_name = a.source_schema_name
   AND c.source_table_name = a.source_table_name
   AND CASE WHEN a.by_version THEN c.sys_change_version > COALESCE(a.sys_change_version_end, -1)
            ELSE c.changed_at > COALESCE(a.cdc_max_date, TIMESTAMP '1900-01-01') AND c.changed_at <= TIMESTAMP '2021-01-01' END
  GROUP BY a.task_key
),
counted AS (
  SELECT a.*, p.n, CASE WHEN destination = 'EDW.CORE.FACT_TIME_ENTRY' THEN (SELECT count(*) FROM time_entries) ELSE 0 END AS before,
         sum(p.n) OVER (PARTITION BY destination_database_name, destination_schema_name, destination_table_name) AS added
  FROM active a JOIN appended p USING (task_key)
)
SELECT source_id, destination_database_name, destination_schema_name, destination_table_name, task_key,
       before AS target_initial_row_count,
       CASE WHEN source_type = 'Master' THEN 0 ELSE n END AS extract_row_count,
       CASE WHEN source_type = 'Master' THEN 0 ELSE before + added END AS target_final_row_count
FROM counted
