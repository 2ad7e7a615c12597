SELECT range_id, date,
       CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(day(date) AS VARCHAR) || CASE WHEN day(date) IN (11, 12, 13) THEN 'th'
                                          WHEN day(date) % 10 = 1 THEN 'st'
                                          WHEN day(date) % 10 = 2 THEN 'nd'
                                          WHEN day(date) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
       strftime(date, '%A') AS day_name,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week_usa,
       CAST(isodow(date) AS INTEGER) AS day_of_week_uk,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       isodow(date) BETWEEN 1 AND 5 AS is_weekday
FROM ({{date_spine}})
