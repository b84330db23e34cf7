SELECT DISTINCT Date, CAST(Date - INTERVAL 8 YEAR AS DATE) AS Minus8, CAST(Date - INTERVAL 7 YEAR AS DATE) AS Minus7
FROM replay_dates
