SELECT 'products' AS TableName, 'Name' AS ColumnName, CAST(count(*) FILTER (WHERE length(Name) > 50) AS BIGINT) AS Violations FROM products
UNION ALL
SELECT 'etl_log_events' AS TableName, 'ServerName' AS ColumnName, CAST(count(*) FILTER (WHERE length(ServerName) > 50) AS BIGINT) AS Violations FROM etl_log_events
UNION ALL
SELECT 'etl_log_events' AS TableName, 'ProcessName' AS ColumnName, CAST(count(*) FILTER (WHERE length(ProcessName) > 50) AS BIGINT) AS Violations FROM etl_log_events
UNION ALL
SELECT 'etl_log_events' AS TableName, 'ExecutingUser' AS ColumnName, CAST(count(*) FILTER (WHERE length(ExecutingUser) > 50) AS BIGINT) AS Violations FROM etl_log_events
UNION ALL
SELECT 'etl_log_events' AS TableName, 'LogType' AS ColumnName, CAST(count(*) FILTER (WHERE length(LogType) > 1) AS BIGINT) AS Violations FROM etl_log_events
UNION ALL
SELECT 'etl_log_events' AS TableName, 'Message' AS ColumnName, CAST(count(*) FILTER (WHERE length(Message) > 4000) AS BIGINT) AS Violations FROM etl_log_events
