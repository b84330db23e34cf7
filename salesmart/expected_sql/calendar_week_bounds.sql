WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS FirstDateofWeek,
       CAST(Date + CAST(6 - dayofweek(Date) AS INTEGER) AS DATE) AS LastDateofWeek
FROM d
