SELECT range_id, date,
       CAST(date_trunc('month', date) AS DATE) AS first_day_of_month,
       last_day(date) AS last_day_of_month,
       CAST(date_trunc('quarter', date) AS DATE) AS first_day_of_quarter,
       CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_day_of_quarter,
       CAST(date_trunc('year', date) AS DATE) AS first_day_of_year,
       make_date(year(date), 12, 31) AS last_day_of_year
FROM ({{date_spine}})
