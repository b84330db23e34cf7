WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CAST(NULL AS INTEGER) AS FinancialYear,
       CAST(NULL AS INTEGER) AS FinancialQuater,
       CAST(NULL AS INTEGER) AS FinancialMonth
FROM d
