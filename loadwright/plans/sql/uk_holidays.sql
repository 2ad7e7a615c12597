SELECT range_id, date, h AS holiday_uk FROM (
  SELECT range_id, date,
         CASE WHEN month(date) = 1 AND day(date) = 1 THEN 'New Year''s Day'
              WHEN month(date) = 12 AND day(date) = 25 THEN 'Christmas Day'
              WHEN month(date) = 12 AND day(date) = 26 THEN 'Boxing Day'
              WHEN month(date) = 8 AND day(date) = 25 THEN 'Summer Bank Holiday'
              WHEN month(date) = 5 AND day(date) = 26 THEN 'Spring Bank Holiday'
              WHEN month(date) = 5 AND day(date) = 5 THEN 'Early May Bank Holiday'
              WHEN month(date) = 4 AND day(date) = 21 THEN 'Easter Monday'
              WHEN month(date) = 4 AND day(date) = 18 THEN 'Good Friday' END AS h
  FROM ({{date_spine}})) WHERE h IS NOT NULL
