SELECT SalesOrderID, ProductID, OrderQty, LineTotal FROM order_details
