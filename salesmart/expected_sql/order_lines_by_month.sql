WITH l AS (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID, OrderQty, LineTotal FROM order_details),
oh AS (SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT l.SalesOrderDetailID, l.SalesOrderID, l.ProductID, l.OrderQty, CAST(l.LineTotal AS DECIMAL(38,6)) AS LineTotal,
       CAST(year(oh.OrderDate) AS INTEGER) AS Year, CAST(month(oh.OrderDate) AS INTEGER) AS Month
FROM l JOIN oh ON oh.SalesOrderID = l.SalesOrderID
