WITH h AS (
  SELECT t.user_id, t.time_in_minutes, year(c.date) AS year, c.holiday_usa, c.holiday_uk
  FROM time_entries t JOIN ({{fact_calendar_holidays}}) c ON c.date = t.date_performed
)
SELECT country, holiday_name, CAST(year AS INTEGER) AS year, COUNT(*) AS entries,
       CAST(COALESCE(SUM(time_in_minutes), 0) AS BIGINT) AS total_minutes, COUNT(DISTINCT user_id) AS users
FROM (SELECT 'US' AS country, holiday_usa AS holiday_name, year, user_id, time_in_minutes FROM h WHERE holiday_usa IS NOT NULL
      UNION ALL
      SELECT 'UK', holiday_uk, year, user_id, time_in_minutes FROM h WHERE holiday_uk IS NOT NULL)
GROUP BY 1, 2, 3
