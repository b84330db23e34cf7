WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
r AS (SELECT CAST(OrderDate AS DATE) AS Day, count(*) AS Orders, CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS TotalRevenue
      FROM o WHERE OrderDate IS NOT NULL  GROUP BY 1)
, m AS (SELECT Date, min(ReplacementDate) AS ReplacementDate FROM replay_dates GROUP BY Date)
SELECT m.Date, m.ReplacementDate, CAST(year(m.ReplacementDate) * 10000 + month(m.ReplacementDate) * 100 + day(m.ReplacementDate) AS BIGINT) AS DateId, r.TotalRevenue
FROM m JOIN r ON r.Day = m.ReplacementDate
