WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight, ModifiedDate FROM order_headers WHERE OrderDate IS NOT NULL),
x AS (SELECT CAST(OrderDate AS DATE) AS Day, ModifiedDate >= CAST(CAST(OrderDate AS DATE) + 1 AS TIMESTAMP) AS Late, CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4)) AS TotalDue FROM o)
SELECT CAST(year(Day) * 10000 + month(Day) * 100 + day(Day) AS BIGINT) AS DateId, CAST(count(*) FILTER (WHERE Late) AS BIGINT) AS LateOrders,
       CAST(sum(TotalDue) FILTER (WHERE Late) AS DECIMAL(19,4)) AS LateRevenue,
       CAST(COALESCE(sum(TotalDue) FILTER (WHERE NOT Late), 0) AS DECIMAL(19,4)) AS OnTimeRevenue
FROM x GROUP BY Day HAVING count(*) FILTER (WHERE Late) > 0
