WITH o AS (SELECT DISTINCT SalesOrderID, TerritoryID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT CAST(year(OrderDate) * 10000 + month(OrderDate) * 100 + day(OrderDate) AS BIGINT) AS DateId, CAST(TerritoryID AS INTEGER) AS TerritoryID,
       CAST(count(*) AS BIGINT) AS Orders,
       CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS TotalRevenue
FROM o GROUP BY 1, 2
