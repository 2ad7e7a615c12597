SELECT range_id, date,
       CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%B') AS month_name,
       CAST((month(date) - 1) % 3 + 1 AS VARCHAR) AS month_of_quarter,
       CAST(quarter(date) AS INTEGER) AS quarter,
       ['First', 'Second', 'Third', 'Fourth'][quarter(date)] AS quarter_name,
       CAST(year(date) AS INTEGER) AS year,
       'CY ' || CAST(year(date) AS VARCHAR) AS year_name,
       strftime(date, '%b-%Y') AS month_year,
       strftime(date, '%m%Y') AS mmyyyy
FROM ({{date_spine}})
