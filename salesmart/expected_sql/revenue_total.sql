WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers)
SELECT CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS TotalRevenue FROM o
WHERE OrderDate >= TIMESTAMP '2013-12-01 00:00:00' AND OrderDate < TIMESTAMP '2014-01-01 00:00:00'
