SELECT DISTINCT CAST(date_diff('day', DATE '2020-01-01', Date) + 1 AS BIGINT) AS Id, Date,
       CAST(Date - INTERVAL 8 YEAR AS DATE) AS ReplacementDate FROM replay_dates WHERE Date IS NOT NULL
