SELECT range_id, date, h AS holiday_usa FROM (
  SELECT range_id, date,
         CASE WHEN month(date) = 11 AND dayofweek(date) = 4 AND (day(date) - 1) // 7 = 3 THEN 'Thanksgiving Day'
              WHEN month(date) = 1 AND dayofweek(date) = 1 AND (day(date) - 1) // 7 = 2 AND year(date) >= 1983 THEN 'Martin Luther King Jr Day'
              WHEN month(date) = 2 AND dayofweek(date) = 1 AND (day(date) - 1) // 7 = 2 THEN 'President''s Day'
              WHEN month(date) = 5 AND dayofweek(date) = 0 AND (day(date) - 1) // 7 = 1 THEN 'Mother''s Day'
              WHEN month(date) = 6 AND dayofweek(date) = 0 AND (day(date) - 1) // 7 = 2 THEN 'Father''s Day' END AS h
  FROM ({{date_spine}})) WHERE h IS NOT NULL
