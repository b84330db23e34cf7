WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
l AS (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID, OrderQty, LineTotal FROM order_details),
oh AS (SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers),
t AS (SELECT CAST(year(oh.OrderDate) AS INTEGER) AS Year, CAST(month(oh.OrderDate) AS INTEGER) AS Month, l.ProductID AS ProductId,
             p.Name AS ProductName, CAST(sum(l.OrderQty) AS INTEGER) AS AmountOrdered, CAST(sum(l.LineTotal) AS DECIMAL(38,6)) AS TotalRevenue
      FROM l JOIN oh ON oh.SalesOrderID = l.SalesOrderID JOIN products p ON p.ProductID = l.ProductID
      WHERE oh.OrderDate >= TIMESTAMP '2011-06-01 00:00:00' AND oh.OrderDate < TIMESTAMP '2014-07-01 00:00:00'
      GROUP BY 1, 2, 3, 4)
, h AS (SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month, CAST(sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS DECIMAL(19,4)) AS HeaderRevenue
      FROM o WHERE OrderDate IS NOT NULL GROUP BY 1, 2),
lm AS (SELECT Year, Month, CAST(sum(TotalRevenue) AS DECIMAL(38,6)) AS LineRevenue FROM t GROUP BY 1, 2)
SELECT h.Year, h.Month, h.HeaderRevenue, lm.LineRevenue, CAST(h.HeaderRevenue - COALESCE(lm.LineRevenue, 0) AS DECIMAL(38,6)) AS Difference
FROM h LEFT JOIN lm ON lm.Year = h.Year AND lm.Month = h.Month
