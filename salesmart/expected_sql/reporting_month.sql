WITH d AS (SELECT DISTINCT ReplacementDate AS Date FROM replay_dates)
SELECT Date, CAST(year(date_trunc('month', Date) - INTERVAL 1 MONTH) AS INTEGER) AS Year,
       CAST(month(date_trunc('month', Date) - INTERVAL 1 MONTH) AS INTEGER) AS Month, CAST(year(Date) AS INTEGER) AS YearAsWritten FROM d
