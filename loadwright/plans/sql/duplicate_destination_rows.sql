SELECT *, COUNT(*) AS copies FROM time_entries GROUP BY ALL HAVING COUNT(*) > 1
