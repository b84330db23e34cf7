WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST(day(Date) AS TINYINT) AS Day,
       CAST(dayofyear(Date) AS SMALLINT) AS DayOfYear,
       CAST(month(Date) AS TINYINT) AS Month,
       CAST(quarter(Date) AS TINYINT) AS Quarter,
       CAST(year(Date) AS INTEGER) AS Year
FROM d
