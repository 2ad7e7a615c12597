SELECT range_id, date,
       CAST((day(date) - 1) // 7 + 1 AS INTEGER) AS day_of_week_in_month,
       CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS day_of_week_in_year,
       CAST((date - CAST(date_trunc('quarter', date) AS DATE)) // 7 + 1 AS INTEGER) AS day_of_quarter
FROM ({{date_spine}})
