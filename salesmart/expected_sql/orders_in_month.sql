SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers
WHERE OrderDate >= TIMESTAMP '2012-02-01 00:00:00' AND OrderDate < TIMESTAMP '2012-03-01 00:00:00'
