WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST(year(Date) - year(DATE '2021-04-12') AS SMALLINT) AS CurrentYear,
       CAST((year(Date) - year(DATE '2021-04-12')) * 4 + quarter(Date) - quarter(DATE '2021-04-12') AS SMALLINT) AS CurrentQuater,
       CAST((year(Date) - year(DATE '2021-04-12')) * 12 + month(Date) - month(DATE '2021-04-12') AS SMALLINT) AS CurrentMonth,
       CAST((date_diff('day', DATE '2021-04-12', Date) - dayofweek(Date) + dayofweek(DATE '2021-04-12')) // 7 AS SMALLINT) AS CurrentWeek,
       CAST(date_diff('day', DATE '2021-04-12', Date) AS SMALLINT) AS CurrentDay
FROM d
