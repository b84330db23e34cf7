WITH e AS (SELECT DISTINCT * FROM etl_log_events)
SELECT RunId, min(ProcessName) AS ProcessName, min(EventTime) AS FirstEventTime, max(EventTime) AS LastEventTime,
       CAST(count(*) AS BIGINT) AS Events, CAST(count(*) FILTER (WHERE upper(LogType) = 'W') AS BIGINT) AS Warnings,
       CASE WHEN bool_or(upper(LogType) = 'E') THEN 'failed' WHEN bool_or(upper(LogType) = 'S') THEN 'succeeded' ELSE 'incomplete' END AS Outcome
FROM e GROUP BY RunId
