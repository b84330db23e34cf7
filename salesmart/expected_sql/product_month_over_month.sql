WITH l AS (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID, OrderQty, LineTotal FROM order_details),
oh AS (SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers),
t AS (SELECT CAST(year(oh.OrderDate) AS INTEGER) AS Year, CAST(month(oh.OrderDate) AS INTEGER) AS Month, l.ProductID AS ProductId,
             p.Name AS ProductName, CAST(sum(l.OrderQty) AS INTEGER) AS AmountOrdered, CAST(sum(l.LineTotal) AS DECIMAL(38,6)) AS TotalRevenue
      FROM l JOIN oh ON oh.SalesOrderID = l.SalesOrderID JOIN products p ON p.ProductID = l.ProductID
      WHERE oh.OrderDate >= TIMESTAMP '2011-06-01 00:00:00' AND oh.OrderDate < TIMESTAMP '2014-07-01 00:00:00'
      GROUP BY 1, 2, 3, 4)
, m AS (SELECT *, Year * 12 + Month - 1 AS mi FROM t)
SELECT a.Year, a.Month, a.ProductId, a.ProductName, a.TotalRevenue, b.TotalRevenue AS PreviousRevenue,
       CAST(a.TotalRevenue - b.TotalRevenue AS DECIMAL(38,6)) AS Change
FROM m a LEFT JOIN m b ON b.ProductId = a.ProductId AND b.mi = a.mi - 1
