WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
l AS (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID, OrderQty, LineTotal FROM order_details),
oh AS (SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers),
t AS (SELECT CAST(year(oh.OrderDate) AS INTEGER) AS Year, CAST(month(oh.OrderDate) AS INTEGER) AS Month, l.ProductID AS ProductId,
             p.Name AS ProductName, CAST(sum(l.OrderQty) AS INTEGER) AS AmountOrdered, CAST(sum(l.LineTotal) AS DECIMAL(38,6)) AS TotalRevenue
      FROM l JOIN oh ON oh.SalesOrderID = l.SalesOrderID JOIN products p ON p.ProductID = l.ProductID
      WHERE oh.OrderDate >= TIMESTAMP '2012-12-01 00:00:00' AND oh.OrderDate < TIMESTAMP '2013-01-01 00:00:00'
      GROUP BY 1, 2, 3, 4)
, dn AS (SELECT count(*) AS N FROM o WHERE OrderDate >= TIMESTAMP '2013-12-02 00:00:00' AND OrderDate < TIMESTAMP '2013-12-03 00:00:00'),
ml AS (SELECT count(*) AS N FROM l JOIN oh ON oh.SalesOrderID = l.SalesOrderID JOIN products p ON p.ProductID = l.ProductID
       WHERE oh.OrderDate >= TIMESTAMP '2012-12-01 00:00:00' AND oh.OrderDate < TIMESTAMP '2013-01-01 00:00:00')
SELECT 'uspOrderRevenueDaily' AS ProcessName, 'extract' AS Step, CAST(N AS BIGINT) AS Rows FROM dn
UNION ALL SELECT 'uspOrderRevenueDaily', 'transform', CAST(1 AS BIGINT) FROM dn WHERE N > 0
UNION ALL SELECT 'uspOrderRevenueDaily', 'load', CAST(1 AS BIGINT) FROM dn WHERE N > 0
UNION ALL SELECT 'uspTopProductsMonthly', 'extract', CAST(N AS BIGINT) FROM ml
UNION ALL SELECT 'uspTopProductsMonthly', 'transform', CAST(count(*) AS BIGINT) FROM t
UNION ALL SELECT 'uspTopProductsMonthly', 'load', CAST(count(*) AS BIGINT) FROM t
