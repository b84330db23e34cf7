WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
r AS (SELECT CAST(OrderDate AS DATE) AS Day, CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS TotalRevenue
      FROM o WHERE OrderDate IS NOT NULL GROUP BY 1)
SELECT CAST(year(Day) * 10000 + month(Day) * 100 + day(Day) AS BIGINT) AS DateId, Day AS Date, TotalRevenue,
       CAST(sum(TotalRevenue) OVER (PARTITION BY year(Day), month(Day) ORDER BY Day) AS DECIMAL(19,4)) AS MonthToDateRevenue
FROM r
