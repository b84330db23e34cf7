WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, dayofweek(Date) IN (0, 6) AS IsWeekend
FROM d
