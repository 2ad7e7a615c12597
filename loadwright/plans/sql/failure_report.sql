WITH m AS (
  SELECT t.task_name, l.message, l.message_date, l.message_log_key
  FROM etl_message_log l JOIN etl_task t ON t.task_key = l.task_key
),
latest AS (
  SELECT task_name, message, message_date FROM (
    SELECT *, row_number() OVER (PARTITION BY task_name ORDER BY message_date DESC, message_log_key DESC) AS rn FROM m
  ) WHERE rn = 1
),
runs AS (
  SELECT task_name, COUNT(*) AS runs, COUNT(*) FILTER (WHERE execution_stop_date IS NULL) AS unfinished_runs
  FROM etl_task GROUP BY task_name
),
cnt AS (SELECT task_name, COUNT(*) AS messages FROM m GROUP BY task_name)
SELECT r.task_name, r.runs, r.unfinished_runs, COALESCE(c.messages, 0) AS messages,
       l.message AS latest_message, l.message_date AS latest_message_date
FROM runs r
LEFT JOIN cnt c ON c.task_name IS NOT DISTINCT FROM r.task_name
LEFT JOIN latest l ON l.task_name IS NOT DISTINCT FROM r.task_name
