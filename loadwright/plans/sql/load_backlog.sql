WITH l AS ({{last_successful_runs}})
SELECT r.source_id, r.source_database_name, r.source_schema_name, r.source_table_name, r.is_active, l.cdc_max_date AS mark,
       epoch_us(TIMESTAMP '2021-01-01') / 3.6e9 - epoch_us(l.cdc_max_date) / 3.6e9 AS hours_behind,
       (SELECT count(DISTINCT c.sys_change_version) FROM source_changes c
        WHERE c.source_database_name = r.source_database_name AND c.source_schema_name = r.source_schema_name
          AND c.source_table_name = r.source_table_name AND c.changed_at <= TIMESTAMP '2021-01-01'
          AND (l.task_key IS NULL OR c.changed_at > l.cdc_max_date)) AS waiting_changes,
       (SELECT count(*) FROM etl_task t
        WHERE t.primary_source_database_name = r.source_database_name AND t.primary_source_schema_name = r.source_schema_name
          AND t.primary_source_table_name = r.source_table_name AND (l.task_key IS NULL OR t.task_key > l.task_key)
          AND t.successful_processing_ind IS DISTINCT FROM true) AS failed_since
FROM source_registry r
LEFT JOIN l ON l.primary_source_database_name = r.source_database_name AND l.primary_source_schema_name = r.source_schema_name
           AND l.primary_source_table_name = r.source_table_name
