WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
r AS (SELECT CAST(OrderDate AS DATE) AS Day, count(*) AS Orders, CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS TotalRevenue
      FROM o WHERE OrderDate IS NOT NULL  GROUP BY 1)
SELECT CAST(year(Day) * 10000 + month(Day) * 100 + day(Day) AS BIGINT) AS DateId, Day AS Date, dayname(Day) AS WeekDayName, dayofweek(Day) IN (0, 6) AS IsWeekend,
       (month(Day) = 12 AND day(Day) = 25) AS IsHoliday, monthname(Day) AS MonthName, CAST(year(Day) AS INTEGER) AS Year, TotalRevenue FROM r
