WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, make_date(year(Date), (quarter(Date) - 1) * 3 + 1, 1) AS FirstDateofQuater, last_day(make_date(year(Date), quarter(Date) * 3, 1)) AS LastDateofQuater,
       DATE '2021-04-01' AS FirstDateofQuaterAsWritten, DATE '2021-06-30' AS LastDateofQuaterAsWritten FROM d
