SELECT r.range_id, CAST(g.d AS DATE) AS date
FROM calendar_ranges r,
     LATERAL (SELECT unnest(generate_series(r.start_date::TIMESTAMP, r.end_date::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d) g
WHERE r.start_date < r.end_date
