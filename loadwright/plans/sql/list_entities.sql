SELECT DISTINCT regexp_extract(page_path, '^exports/dev/([^/]+)/', 1) AS table_name
FROM api_pages WHERE regexp_extract(page_path, '^exports/dev/([^/]+)/', 1) <> ''
