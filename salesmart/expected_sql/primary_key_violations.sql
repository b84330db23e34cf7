SELECT 'order_headers' AS TableName, CAST(SalesOrderID AS VARCHAR) AS KeyValue, CAST(count(*) AS BIGINT) AS Occurrences FROM order_headers GROUP BY SalesOrderID HAVING count(*) > 1
UNION ALL
SELECT 'order_details' AS TableName, CAST(SalesOrderDetailID AS VARCHAR) AS KeyValue, CAST(count(*) AS BIGINT) AS Occurrences FROM order_details GROUP BY SalesOrderDetailID HAVING count(*) > 1
UNION ALL
SELECT 'products' AS TableName, CAST(ProductID AS VARCHAR) AS KeyValue, CAST(count(*) AS BIGINT) AS Occurrences FROM products GROUP BY ProductID HAVING count(*) > 1
UNION ALL
SELECT 'replay_dates' AS TableName, CAST(Date AS VARCHAR) AS KeyValue, CAST(count(*) AS BIGINT) AS Occurrences FROM replay_dates GROUP BY Date HAVING count(*) > 1
