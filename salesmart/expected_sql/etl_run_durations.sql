WITH e AS (SELECT DISTINCT * FROM etl_log_events),
r AS (SELECT RunId, min(ProcessName) AS ProcessName, min(EventTime) AS f, max(EventTime) AS l,
             CASE WHEN bool_or(upper(LogType) = 'E') THEN 'failed' WHEN bool_or(upper(LogType) = 'S') THEN 'succeeded' ELSE 'incomplete' END AS Outcome
      FROM e GROUP BY RunId)
SELECT ProcessName, Outcome, CAST(count(*) AS BIGINT) AS Runs,
       CAST(avg(epoch_us(l) - epoch_us(f)) / 1e6 AS DECIMAL(18,3)) AS AvgSeconds,
       CAST(max(epoch_us(l) - epoch_us(f)) / 1e6 AS DECIMAL(18,3)) AS MaxSeconds
FROM r GROUP BY 1, 2
