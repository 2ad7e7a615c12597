WITH days AS ({{working_calendar}}),
live AS (
  SELECT DISTINCT user_id, date_performed AS date FROM (
    SELECT *, rank() OVER (PARTITION BY time_entry_id ORDER BY updated_at DESC, etl_task_key DESC NULLS LAST) AS rk FROM time_entries
  ) JOIN days ON days.date = date_performed WHERE rk = 1 AND NOT is_deleted
),
span AS (SELECT user_id, min(date) AS lo, max(date) AS hi FROM live GROUP BY user_id),
looked AS (
  SELECT s.user_id, d.date, l.date IS NULL AS missing, row_number() OVER (PARTITION BY s.user_id ORDER BY d.date) AS n
  FROM span s JOIN days d ON d.working AND d.date > s.lo AND d.date < s.hi LEFT JOIN live l ON l.user_id = s.user_id AND l.date = d.date
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY user_id ORDER BY date) AS run FROM looked WHERE missing)
SELECT user_id, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS int) AS working_days FROM runs GROUP BY user_id, run
