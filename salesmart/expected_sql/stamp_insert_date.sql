SELECT SalesOrderID, TIMESTAMP '2021-04-12 08:30:00' AS InsertDate FROM order_headers
