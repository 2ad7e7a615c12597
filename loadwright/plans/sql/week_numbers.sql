SELECT range_id, date,
       CAST((day(date) + dayofweek(CAST(date_trunc('month', date) AS DATE)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_of_month,
       CAST((date - CAST(date_trunc('quarter', date) AS DATE)) // 7 + 1 AS INTEGER) AS week_of_quarter,
       CAST((dayofyear(date) + dayofweek(CAST(date_trunc('year', date) AS DATE)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_of_year
FROM ({{date_spine}})
