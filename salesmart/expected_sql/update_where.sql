WITH b AS (SELECT least(DATE '1990-01-01', min(CAST(OrderDate AS DATE))) AS lo,
                  greatest(DATE '2030-12-30', max(CAST(OrderDate AS DATE))) AS hi FROM order_headers),
d AS (SELECT CAST(g.ts AS DATE) AS Date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(ts))
SELECT CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS INTEGER) AS DateID,
       (month(Date) = 12 AND day(Date) = 25) AS IsHoliday,
       CASE WHEN month(Date) = 12 AND day(Date) = 25 THEN 'Christmas' END AS HolidayName,
       CASE WHEN month(Date) = 2 AND day(Date) = 14 THEN 'Valentines Day' END AS SpecialDays
FROM d
