SELECT template, COUNT(*) AS messages, COUNT(DISTINCT task_key) AS tasks, MIN(message_date) AS first_seen, MAX(message_date) AS last_seen
FROM (
  SELECT task_key, message_date,
         trim(regexp_replace(regexp_replace(regexp_replace(message, '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g'), '\s+', ' ', 'g')) AS template
  FROM etl_message_log WHERE message IS NOT NULL
) GROUP BY template
