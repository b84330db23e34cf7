WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, make_date(year(Date), 1, 1) AS FirstDateofYear,
       make_date(year(Date), 12, 31) AS LastDateofYear,
       make_date(year(Date), month(Date), 1) AS FirstDateofMonth,
       last_day(Date) AS LastDateofMonth
FROM d
