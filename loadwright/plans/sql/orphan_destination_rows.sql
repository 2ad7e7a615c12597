SELECT etl_task_key, reason, COUNT(*) AS rows FROM (
  SELECT e.etl_task_key,
         CASE WHEN e.etl_task_key IS NULL THEN 'null_key'
              WHEN t.task_key IS NULL THEN 'unknown_key'
              WHEN t.successful_processing_ind IS NOT TRUE THEN 'unfinished_run' END AS reason
  FROM time_entries e LEFT JOIN etl_task t ON t.task_key = e.etl_task_key
) WHERE reason IS NOT NULL GROUP BY 1, 2
