WITH o AS (SELECT DISTINCT SalesOrderID, CustomerID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers WHERE OrderDate IS NOT NULL),
c AS (SELECT year(OrderDate) AS Year, month(OrderDate) AS Month, CustomerID,
             sum(CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))) AS Revenue FROM o GROUP BY 1, 2, 3),
m AS (SELECT Year, Month, sum(Revenue) AS TotalRevenue, count(*) AS Customers FROM c GROUP BY 1, 2),
t AS (SELECT Year, Month, sum(Revenue) AS TopRevenue FROM
        (SELECT *, rank() OVER (PARTITION BY Year, Month ORDER BY Revenue DESC) AS r FROM c) WHERE r <= 10 GROUP BY 1, 2)
SELECT CAST(m.Year AS INTEGER) AS Year, CAST(m.Month AS INTEGER) AS Month, CAST(Customers AS BIGINT) AS Customers,
       CAST(TotalRevenue AS DECIMAL(19,4)) AS TotalRevenue, CAST(TopRevenue AS DECIMAL(19,4)) AS TopRevenue,
       CAST(CASE WHEN TotalRevenue <> 0 THEN TopRevenue / TotalRevenue END AS DECIMAL(9,6)) AS TopShare
FROM m LEFT JOIN t ON t.Year = m.Year AND t.Month = m.Month
