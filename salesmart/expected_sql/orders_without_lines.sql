SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers
WHERE SalesOrderID NOT IN (SELECT SalesOrderID FROM order_details)
