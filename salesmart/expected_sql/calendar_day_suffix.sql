WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CASE WHEN day(Date) IN (1, 21, 31) THEN 'st' WHEN day(Date) IN (2, 22) THEN 'nd' WHEN day(Date) IN (3, 23) THEN 'rd' ELSE 'th' END AS DaySuffix
FROM d
