SELECT DISTINCT SalesOrderID, CAST(year(OrderDate) * 10000 + month(OrderDate) * 100 + day(OrderDate) AS INTEGER) AS OrderDateKey
FROM order_headers WHERE OrderDate IS NOT NULL
