WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST((dayofyear(Date) + dayofweek(CAST(date_trunc('year', Date) AS DATE)) - 1) // 7 + 1 AS TINYINT) AS WeekOfYear,
       CAST((day(Date) + dayofweek(CAST(date_trunc('month', Date) AS DATE)) - 1) // 7 + 1 AS TINYINT) AS WeekOfMonth
FROM d
