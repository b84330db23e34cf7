SELECT SalesOrderDetailID AS Id, ProductID AS ProductId, CAST(NULL AS VARCHAR) AS ProductName, OrderQty,
       CAST(LineTotal AS DECIMAL(38,6)) AS LineTotal, CAST(NULL AS TIMESTAMP) AS InsertDate FROM order_details
