SELECT range_id, date,
       CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key,
       strftime(date, '%d/%m/%Y') AS full_date_uk,
       strftime(date, '%m/%d/%Y') AS full_date_usa
FROM ({{date_spine}})
