SELECT CAST(strftime(CAST(g.ts AS DATE), '%Y%m%d') AS INTEGER) AS DateID
FROM generate_series(DATE '2012-02-01', DATE '2012-02-29', INTERVAL 1 DAY) AS g(ts)
