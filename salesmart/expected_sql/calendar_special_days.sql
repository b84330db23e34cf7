WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CASE WHEN month(Date) = 2 AND day(Date) = 14 THEN 'Valentines Day' END AS SpecialDays
FROM d
