WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, monthname(Date) AS MonthName,
       upper(left(monthname(Date), 3)) AS MonthNameShort,
       left(monthname(Date), 1) AS MonthNameFirstLetter
FROM d
