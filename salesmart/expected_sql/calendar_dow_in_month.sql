WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST((day(Date) - 1) // 7 + 1 AS TINYINT) AS DOWInMonth, CAST(day(Date) AS TINYINT) AS DOWInMonthAsWritten FROM d
