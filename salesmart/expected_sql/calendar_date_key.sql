WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS INTEGER) AS DateID
FROM d
