SELECT workspace_id, total_minutes, weekend_minutes,
       CASE WHEN total_minutes <> 0 THEN weekend_minutes / total_minutes END AS weekend_share
FROM (
  SELECT t.workspace_id, CAST(SUM(t.time_in_minutes) AS BIGINT) AS total_minutes,
         CAST(SUM(CASE WHEN NOT c.is_weekday THEN t.time_in_minutes ELSE 0 END) AS BIGINT) AS weekend_minutes
  FROM time_entries t JOIN ({{fact_calendar_holidays}}) c ON c.date = t.date_performed
  GROUP BY t.workspace_id
)
