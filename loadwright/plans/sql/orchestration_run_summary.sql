SELECT t.pipeline_run_id, COUNT(*) AS tasks,
       COUNT(*) FILTER (WHERE successful_processing_ind) AS succeeded,
       COUNT(*) FILTER (WHERE execution_stop_date IS NULL) AS unfinished,
       COALESCE(MAX(m.n), 0) AS messages,
       MIN(execution_start_date) AS first_start, MAX(execution_stop_date) AS last_stop
FROM etl_task t
LEFT JOIN (SELECT pipeline_run_id, COUNT(*) AS n FROM etl_message_log GROUP BY 1) m
  ON m.pipeline_run_id IS NOT DISTINCT FROM t.pipeline_run_id
GROUP BY t.pipeline_run_id
