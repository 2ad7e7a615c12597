SELECT range_id, -1 AS date_key, DATE '1990-01-01' AS date, '1/1/1990' AS full_date_uk, '1/1/1990' AS full_date_usa,
       0 AS day_of_month, 'NA' AS day_suffix, 'NA' AS day_name, 0 AS day_of_week_usa, 0 AS day_of_week_uk,
       0 AS day_of_week_in_month, 0 AS day_of_week_in_year, 0 AS day_of_quarter, 0 AS day_of_year,
       0 AS week_of_month, 0 AS week_of_quarter, 0 AS week_of_year, 0 AS month, 'NA' AS month_name,
       'NA' AS month_of_quarter, 0 AS quarter, 'NA' AS quarter_name, 0 AS year, 'NA' AS year_name,
       'NA' AS month_year, 'NA' AS mmyyyy, DATE '1990-01-01' AS first_day_of_month, DATE '1990-01-01' AS last_day_of_month,
       DATE '1990-01-01' AS first_day_of_quarter, DATE '1990-01-01' AS last_day_of_quarter,
       DATE '1990-01-01' AS first_day_of_year, DATE '1990-01-01' AS last_day_of_year,
       false AS is_holiday_usa, false AS is_weekday, 'NA' AS holiday_usa, false AS is_holiday_uk, 'NA' AS holiday_uk
FROM calendar_ranges
