SELECT date, holiday_usa, holiday_uk, is_weekday FROM (
  SELECT date,
    CASE WHEN month(date) = 12 AND day(date) = 25 THEN 'Christmas Day'
         WHEN month(date) = 7 AND day(date) = 4 THEN 'Independence Day'
         WHEN month(date) = 1 AND day(date) = 1 THEN 'New Year''s Day'
         WHEN month(date) = 2 AND day(date) = 14 THEN 'Valentine''s Day'
         WHEN month(date) = 3 AND day(date) = 17 THEN 'Saint Patrick''s Day'
         WHEN month(date) = 10 AND day(date) = 31 THEN 'Halloween'
         WHEN month(date) = 11 AND dayofweek(date) = 4 AND (day(date) - 1) // 7 = 3 THEN 'Thanksgiving Day'
         WHEN month(date) = 1 AND dayofweek(date) = 1 AND (day(date) - 1) // 7 = 2 AND year(date) >= 1983 THEN 'Martin Luther King Jr Day'
         WHEN month(date) = 2 AND dayofweek(date) = 1 AND (day(date) - 1) // 7 = 2 THEN 'President''s Day'
         WHEN month(date) = 5 AND dayofweek(date) = 0 AND (day(date) - 1) // 7 = 1 THEN 'Mother''s Day'
         WHEN month(date) = 6 AND dayofweek(date) = 0 AND (day(date) - 1) // 7 = 2 THEN 'Father''s Day'
         WHEN month(date) = 5 AND dayofweek(date) = 1 AND day(date) + 7 > day(last_day(date)) THEN 'Memorial Day'
         WHEN month(date) = 9 AND dayofweek(date) = 1 AND day(date) <= 7 THEN 'Labor Day'
         WHEN month(date) = 11 AND dayofweek(date) = 2 AND day(date) BETWEEN 2 AND 8 THEN 'Election Day' END AS holiday_usa,
    CASE WHEN month(date) = 1 AND day(date) = 1 THEN 'New Year''s Day'
         WHEN month(date) = 12 AND day(date) = 25 THEN 'Christmas Day'
         WHEN month(date) = 12 AND day(date) = 26 THEN 'Boxing Day'
         WHEN month(date) = 8 AND day(date) = 25 THEN 'Summer Bank Holiday'
         WHEN month(date) = 5 AND day(date) = 26 THEN 'Spring Bank Holiday'
         WHEN month(date) = 5 AND day(date) = 5 THEN 'Early May Bank Holiday'
         WHEN month(date) = 4 AND day(date) = 21 THEN 'Easter Monday'
         WHEN month(date) = 4 AND day(date) = 18 THEN 'Good Friday' END AS holiday_uk,
    isodow(date) BETWEEN 1 AND 5 AS is_weekday
  FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '1995-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS date)
)
