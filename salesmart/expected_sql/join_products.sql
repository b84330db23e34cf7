WITH l AS (SELECT DISTINCT SalesOrderDetailID, ProductID FROM order_details)
SELECT l.SalesOrderDetailID, l.ProductID, p.Name AS ProductName FROM l JOIN products p ON p.ProductID = l.ProductID
