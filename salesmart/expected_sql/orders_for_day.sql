SELECT DISTINCT SalesOrderID AS Id, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers
WHERE OrderDate >= TIMESTAMP '2013-12-02 00:00:00' AND OrderDate < TIMESTAMP '2013-12-03 00:00:00'
