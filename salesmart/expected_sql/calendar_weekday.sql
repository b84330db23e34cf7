WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST(dayofweek(Date) + 1 AS TINYINT) AS Weekday,
       dayname(Date) AS WeekDayName,
       upper(left(dayname(Date), 3)) AS WeekDayNameShort,
       left(dayname(Date), 1) AS WeekDayNameFirstLetter
FROM d
