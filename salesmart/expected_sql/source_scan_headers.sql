SELECT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers
