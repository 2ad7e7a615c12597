SELECT t.time_entry_id, t.date_performed,
       CASE WHEN c.date IS NULL THEN -1 ELSE CAST(year(c.date) * 10000 + month(c.date) * 100 + day(c.date) AS INTEGER) END AS date_key,
       CASE WHEN c.date IS NULL THEN 0 ELSE CAST(year(c.date) AS INTEGER) END AS year,
       CASE WHEN c.date IS NULL THEN 0 ELSE CAST(quarter(c.date) AS INTEGER) END AS quarter,
       CASE WHEN c.date IS NULL THEN 0 ELSE CAST(month(c.date) AS INTEGER) END AS month,
       COALESCE(c.is_weekday, false) AS is_weekday,
       CASE WHEN c.date IS NULL THEN false ELSE c.holiday_usa IS NOT NULL END AS is_holiday_usa,
       CASE WHEN c.date IS NULL THEN 'NA' ELSE c.holiday_usa END AS holiday_usa,
       CASE WHEN c.date IS NULL THEN false ELSE c.holiday_uk IS NOT NULL END AS is_holiday_uk,
       CASE WHEN c.date IS NULL THEN 'NA' ELSE c.holiday_uk END AS holiday_uk
FROM time_entries t LEFT JOIN ({{fact_calendar_holidays}}) c ON c.date = t.date_performed
