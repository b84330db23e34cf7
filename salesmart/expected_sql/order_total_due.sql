WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers)
SELECT SalesOrderID, CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4)) AS TotalDue FROM o
