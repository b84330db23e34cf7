WITH d AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS Date FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT Date, CASE WHEN Date >= DATE '1990-01-01' AND Date < DATE '2030-12-31'
  THEN CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS BIGINT) END AS DateId FROM d
