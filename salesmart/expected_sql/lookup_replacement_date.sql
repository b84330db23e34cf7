WITH g AS (SELECT CAST(ts AS DATE) AS Date FROM generate_series(DATE '2019-12-25', DATE '2022-01-07', INTERVAL 1 DAY) AS t(ts)),
m AS (SELECT Date, min(ReplacementDate) AS ReplacementDate FROM replay_dates GROUP BY Date)
SELECT g.Date, m.ReplacementDate FROM g LEFT JOIN m ON m.Date = g.Date
