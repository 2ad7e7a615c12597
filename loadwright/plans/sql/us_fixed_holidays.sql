SELECT range_id, date, h AS holiday_usa FROM (
  SELECT range_id, date,
         CASE WHEN month(date) = 12 AND day(date) = 25 THEN 'Christmas Day'
              WHEN month(date) = 7 AND day(date) = 4 THEN 'Independence Day'
              WHEN month(date) = 1 AND day(date) = 1 THEN 'New Year''s Day'
              WHEN month(date) = 2 AND day(date) = 14 THEN 'Valentine''s Day'
              WHEN month(date) = 3 AND day(date) = 17 THEN 'Saint Patrick''s Day'
              WHEN month(date) = 10 AND day(date) = 31 THEN 'Halloween' END AS h
  FROM ({{date_spine}})) WHERE h IS NOT NULL
