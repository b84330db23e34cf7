WITH g AS (SELECT CAST(ts AS DATE) AS Date FROM generate_series(DATE '2011-06-01', DATE '2014-06-30', INTERVAL 1 DAY) AS t(ts))
SELECT Date, CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS BIGINT) AS DateId FROM g
WHERE Date NOT IN (SELECT CAST(OrderDate AS DATE) FROM order_headers WHERE OrderDate IS NOT NULL)
