WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers)
SELECT SalesOrderID, concat_ws(',', CASE WHEN OrderDate IS NULL THEN 'OrderDate' END, CASE WHEN SubTotal IS NULL THEN 'SubTotal' END,
       CASE WHEN TaxAmt IS NULL THEN 'TaxAmt' END, CASE WHEN Freight IS NULL THEN 'Freight' END) AS NullColumns
FROM o WHERE OrderDate IS NULL OR SubTotal IS NULL OR TaxAmt IS NULL OR Freight IS NULL
