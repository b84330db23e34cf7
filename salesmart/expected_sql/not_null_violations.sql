SELECT 'order_headers' AS TableName, 'SalesOrderID' AS ColumnName, CAST(count(*) FILTER (WHERE SalesOrderID IS NULL) AS BIGINT) AS NullCount FROM order_headers
UNION ALL
SELECT 'order_headers' AS TableName, 'OrderDate' AS ColumnName, CAST(count(*) FILTER (WHERE OrderDate IS NULL) AS BIGINT) AS NullCount FROM order_headers
UNION ALL
SELECT 'order_headers' AS TableName, 'SubTotal' AS ColumnName, CAST(count(*) FILTER (WHERE SubTotal IS NULL) AS BIGINT) AS NullCount FROM order_headers
UNION ALL
SELECT 'order_headers' AS TableName, 'TaxAmt' AS ColumnName, CAST(count(*) FILTER (WHERE TaxAmt IS NULL) AS BIGINT) AS NullCount FROM order_headers
UNION ALL
SELECT 'order_headers' AS TableName, 'Freight' AS ColumnName, CAST(count(*) FILTER (WHERE Freight IS NULL) AS BIGINT) AS NullCount FROM order_headers
UNION ALL
SELECT 'order_details' AS TableName, 'SalesOrderID' AS ColumnName, CAST(count(*) FILTER (WHERE SalesOrderID IS NULL) AS BIGINT) AS NullCount FROM order_details
UNION ALL
SELECT 'order_details' AS TableName, 'ProductID' AS ColumnName, CAST(count(*) FILTER (WHERE ProductID IS NULL) AS BIGINT) AS NullCount FROM order_details
UNION ALL
SELECT 'order_details' AS TableName, 'OrderQty' AS ColumnName, CAST(count(*) FILTER (WHERE OrderQty IS NULL) AS BIGINT) AS NullCount FROM order_details
UNION ALL
SELECT 'order_details' AS TableName, 'LineTotal' AS ColumnName, CAST(count(*) FILTER (WHERE LineTotal IS NULL) AS BIGINT) AS NullCount FROM order_details
