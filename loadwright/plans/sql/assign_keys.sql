SELECT request_id, (SELECT COALESCE(MAX(task_key), 0) FROM etl_task) + row_number() OVER (ORDER BY requested_at, request_id) AS task_key
FROM load_requests
