SELECT range_id, date, 'Election Day' AS holiday_usa
FROM ({{date_spine}})
WHERE month(date) = 11 AND dayofweek(date) = 2 AND day(date) BETWEEN 2 AND 8
