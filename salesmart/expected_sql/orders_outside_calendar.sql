SELECT DISTINCT SalesOrderID, OrderDate, CASE WHEN OrderDate IS NULL THEN 'null date' ELSE 'not in calendar' END AS Reason
FROM order_headers WHERE OrderDate IS NULL OR OrderDate < TIMESTAMP '1990-01-01 00:00:00' OR OrderDate >= TIMESTAMP '2030-12-31 00:00:00'
