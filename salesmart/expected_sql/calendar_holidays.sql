WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, (month(Date) = 12 AND day(Date) = 25) AS IsHoliday,
       CASE WHEN month(Date) = 12 AND day(Date) = 25 THEN 'Christmas' END AS HolidayName
FROM d
