SELECT RunId, EventTime, substring(ServerName, 1, 50) AS ServerName,
       COALESCE(ProcessName, 'uspOrderRevenueDaily') AS ProcessName, ExecutingUser FROM etl_log_events
