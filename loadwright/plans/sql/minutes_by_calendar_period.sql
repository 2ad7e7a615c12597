WITH cal AS (
  SELECT date, holiday_usa FROM ({{fact_calendar_holidays}})
)
SELECT CASE WHEN known THEN CAST(year(date_performed) AS INTEGER) ELSE 0 END AS year,
       CASE WHEN known THEN CAST(quarter(date_performed) AS INTEGER) ELSE 0 END AS quarter,
       known AND holiday_usa IS NOT NULL AS is_holiday_usa,
       COUNT(*) AS entries, CAST(COALESCE(SUM(time_in_minutes), 0) AS BIGINT) AS total_minutes
FROM (
  SELECT t.date_performed, t.time_in_minutes, c.holiday_usa,
         COALESCE(t.date_performed >= DATE '1995-01-01' AND t.date_performed < DATE '2021-01-01', false) AS known
  FROM time_entries t LEFT JOIN cal c ON c.date = t.date_performed
)
GROUP BY 1, 2, 3
