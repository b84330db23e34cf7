WITH l AS (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID, OrderQty, LineTotal FROM order_details),
oh AS (SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers)
SELECT l.SalesOrderDetailID, l.SalesOrderID, oh.OrderDate, l.ProductID, l.OrderQty, l.LineTotal
FROM l JOIN oh ON oh.SalesOrderID = l.SalesOrderID
