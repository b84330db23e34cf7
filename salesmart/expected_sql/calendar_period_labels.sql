WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, strftime(Date, '%Y%m') AS YearMonth,
       strftime(Date, '%m%Y') AS MMYYYY,
       strftime(Date, '%Y') || upper(left(monthname(Date), 3)) AS MonthYear
FROM d
