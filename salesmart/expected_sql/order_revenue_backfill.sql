WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
r AS (SELECT CAST(OrderDate AS DATE) AS Day, count(*) AS Orders, CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS TotalRevenue
      FROM o WHERE OrderDate IS NOT NULL AND OrderDate >= TIMESTAMP '2011-06-01 00:00:00' AND OrderDate < TIMESTAMP '2014-07-01 00:00:00' GROUP BY 1)
SELECT CAST(year(Day) * 10000 + month(Day) * 100 + day(Day) AS BIGINT) AS DateId, TotalRevenue FROM r
