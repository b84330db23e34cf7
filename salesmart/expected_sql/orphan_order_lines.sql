WITH l AS (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID FROM order_details)
SELECT SalesOrderDetailID, SalesOrderID, ProductID,
       SalesOrderID NOT IN (SELECT SalesOrderID FROM order_headers) AS MissingOrder,
       ProductID NOT IN (SELECT ProductID FROM products) AS MissingProduct
FROM l WHERE SalesOrderID NOT IN (SELECT SalesOrderID FROM order_headers) OR ProductID NOT IN (SELECT ProductID FROM products)
