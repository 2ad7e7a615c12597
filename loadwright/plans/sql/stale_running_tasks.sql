SELECT t.task_key, t.task_name, t.execution_start_date,
       CAST(epoch_us(TIMESTAMP '2021-01-01') - epoch_us(t.execution_start_date) AS DOUBLE) / 3.6e9 AS hours_open,
       EXISTS (SELECT 1 FROM etl_message_log m WHERE m.task_key = t.task_key) AS has_message
FROM etl_task t
WHERE t.execution_stop_date IS NULL AND t.execution_start_date <= TIMESTAMP '2021-01-01' - INTERVAL 24 HOUR
