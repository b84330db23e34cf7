WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CASE quarter(Date) WHEN 1 THEN 'First' WHEN 2 THEN 'second' WHEN 3 THEN 'third' ELSE 'fourth' END AS QuarterName
FROM d
