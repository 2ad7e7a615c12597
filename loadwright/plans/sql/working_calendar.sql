SELECT date, isodow(date) BETWEEN 1 AND 5
       AND strftime(date, '%m-%d') NOT IN ('01-01', '12-25', '12-26', '08-25', '05-26', '05-05', '04-21', '04-18') AS working
FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '1995-01-01', TIMESTAMP '2021-12-31', INTERVAL 1 DAY)) AS DATE) AS date)
