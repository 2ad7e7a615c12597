SELECT time_entry_id, workspace_id, user_id, story_id, date_performed, time_in_minutes, billable, rate_in_cents, currency, notes,
       created_task_key, created_at, created_by,
       COALESCE(etl_task_key, 123456789) AS etl_task_key,
       CASE WHEN etl_task_key IS NULL THEN TIMESTAMP '2021-01-01' ELSE updated_at END AS updated_at,
       CASE WHEN etl_task_key IS NULL THEN 'svc_loader' ELSE updated_by END AS updated_by,
       is_deleted
FROM time_entries
