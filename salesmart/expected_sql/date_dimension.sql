WITH b AS (SELECT least(DATE '1990-01-01', min(CAST(OrderDate AS DATE))) AS lo,
                  greatest(DATE '2030-12-30', max(CAST(OrderDate AS DATE))) AS hi FROM order_headers),
d AS (SELECT CAST(g.ts AS DATE) AS Date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(ts))
SELECT CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS INTEGER) AS DateID,
       Date AS Date,
       CAST(day(Date) AS TINYINT) AS Day,
       CASE WHEN day(Date) IN (1, 21, 31) THEN 'st' WHEN day(Date) IN (2, 22) THEN 'nd' WHEN day(Date) IN (3, 23) THEN 'rd' ELSE 'th' END AS DaySuffix,
       CAST(dayofweek(Date) + 1 AS TINYINT) AS Weekday,
       dayname(Date) AS WeekDayName,
       upper(left(dayname(Date), 3)) AS WeekDayNameShort,
       left(dayname(Date), 1) AS WeekDayNameFirstLetter,
       CAST((day(Date) - 1) // 7 + 1 AS TINYINT) AS DOWInMonth,
       CAST(dayofyear(Date) AS SMALLINT) AS DayOfYear,
       CAST((day(Date) + dayofweek(CAST(date_trunc('month', Date) AS DATE)) - 1) // 7 + 1 AS TINYINT) AS WeekOfMonth,
       CAST((dayofyear(Date) + dayofweek(CAST(date_trunc('year', Date) AS DATE)) - 1) // 7 + 1 AS TINYINT) AS WeekOfYear,
       CAST(month(Date) AS TINYINT) AS Month,
       monthname(Date) AS MonthName,
       upper(left(monthname(Date), 3)) AS MonthNameShort,
       left(monthname(Date), 1) AS MonthNameFirstLetter,
       CAST(quarter(Date) AS TINYINT) AS Quarter,
       CASE quarter(Date) WHEN 1 THEN 'First' WHEN 2 THEN 'second' WHEN 3 THEN 'third' ELSE 'fourth' END AS QuarterName,
       CAST(year(Date) AS INTEGER) AS Year,
       strftime(Date, '%Y%m') AS YearMonth,
       strftime(Date, '%m%Y') AS MMYYYY,
       strftime(Date, '%Y') || upper(left(monthname(Date), 3)) AS MonthYear,
       dayofweek(Date) IN (0, 6) AS IsWeekend,
       (month(Date) = 12 AND day(Date) = 25) AS IsHoliday,
       CASE WHEN month(Date) = 12 AND day(Date) = 25 THEN 'Christmas' END AS HolidayName,
       CASE WHEN month(Date) = 2 AND day(Date) = 14 THEN 'Valentines Day' END AS SpecialDays,
       CAST(NULL AS INTEGER) AS FinancialYear,
       CAST(NULL AS INTEGER) AS FinancialQuater,
       CAST(NULL AS INTEGER) AS FinancialMonth,
       make_date(year(Date), 1, 1) AS FirstDateofYear,
       make_date(year(Date), 12, 31) AS LastDateofYear,
       make_date(year(Date), (quarter(Date) - 1) * 3 + 1, 1) AS FirstDateofQuater,
       last_day(make_date(year(Date), quarter(Date) * 3, 1)) AS LastDateofQuater,
       make_date(year(Date), month(Date), 1) AS FirstDateofMonth,
       last_day(Date) AS LastDateofMonth,
       CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS FirstDateofWeek,
       CAST(Date + CAST(6 - dayofweek(Date) AS INTEGER) AS DATE) AS LastDateofWeek,
       CAST(year(Date) - year(DATE '2021-04-12') AS SMALLINT) AS CurrentYear,
       CAST((year(Date) - year(DATE '2021-04-12')) * 4 + quarter(Date) - quarter(DATE '2021-04-12') AS SMALLINT) AS CurrentQuater,
       CAST((year(Date) - year(DATE '2021-04-12')) * 12 + month(Date) - month(DATE '2021-04-12') AS SMALLINT) AS CurrentMonth,
       CAST((date_diff('day', DATE '2021-04-12', Date) - dayofweek(Date) + dayofweek(DATE '2021-04-12')) // 7 AS SMALLINT) AS CurrentWeek,
       CAST(date_diff('day', DATE '2021-04-12', Date) AS SMALLINT) AS CurrentDay
FROM d
