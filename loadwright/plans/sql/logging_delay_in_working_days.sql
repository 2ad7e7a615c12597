WITH days AS ({{working_calendar}}),
pairs AS (
  SELECT p.date AS performed, c.date AS created, (SELECT count(*) FROM days w WHERE w.working AND w.date > p.date AND w.date <= c.date) AS delay
  FROM (SELECT DISTINCT date_performed, CAST(created_at AS DATE) AS created_on FROM time_entries) t
  JOIN days p ON p.date = t.date_performed JOIN days c ON c.date = t.created_on
  WHERE p.date <= c.date
)
SELECT workspace_id, count(*) AS entries, avg(delay) AS average_delay, max(delay) AS longest_delay
FROM time_entries e JOIN pairs ON performed = e.date_performed AND created = CAST(e.created_at AS DATE)
GROUP BY workspace_id
