WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
r AS (SELECT CAST(OrderDate AS DATE) AS Day, count(*) AS Orders, CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS TotalRevenue
      FROM o WHERE OrderDate IS NOT NULL  GROUP BY 1)
SELECT CAST(year(Day) AS INTEGER) AS Year, CAST(month(Day) AS INTEGER) AS Month, CAST(sum(Orders) AS BIGINT) AS Orders,
       CAST(count(*) AS INTEGER) AS OrderDays, CAST(sum(TotalRevenue) AS DECIMAL(19,4)) AS TotalRevenue,
       CAST(COALESCE(sum(TotalRevenue) FILTER (WHERE dayofweek(Day) IN (0, 6)), 0) AS DECIMAL(19,4)) AS WeekendRevenue
FROM r GROUP BY 1, 2
