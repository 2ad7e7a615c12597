SELECT range_id, date, h AS holiday_usa FROM (
  SELECT range_id, date,
         CASE WHEN month(date) = 5 AND dayofweek(date) = 1 AND day(date) + 7 > day(last_day(date)) THEN 'Memorial Day'
              WHEN month(date) = 9 AND dayofweek(date) = 1 AND day(date) <= 7 THEN 'Labor Day' END AS h
  FROM ({{date_spine}})) WHERE h IS NOT NULL
