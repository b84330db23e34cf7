WITH o AS (
  SELECT DISTINCT SalesOrderID, year(OrderDate) AS Year, month(OrderDate) AS Month, TerritoryID, OnlineOrderFlag, CustomerID,
         CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4)) AS TotalDue
  FROM order_headers WHERE OrderDate IS NOT NULL)
SELECT CASE WHEN grouping(Year) = 1 THEN 'all' WHEN grouping(Month) = 1 THEN 'year' ELSE 'month' END AS PeriodLevel,
       CAST(Year AS INTEGER) AS Year, CAST(Month AS INTEGER) AS Month, grouping(TerritoryID) = 0 AS ByTerritory, TerritoryID,
       grouping(OnlineOrderFlag) = 0 AS ByChannel, OnlineOrderFlag, count(*) AS Orders, count(DISTINCT CustomerID) AS Customers,
       CAST(sum(TotalDue) AS DECIMAL(19,4)) AS TotalRevenue
FROM o
GROUP BY GROUPING SETS (
  (Year, Month, TerritoryID, OnlineOrderFlag), (Year, Month, TerritoryID), (Year, Month, OnlineOrderFlag), (Year, Month),
  (Year, TerritoryID, OnlineOrderFlag), (Year, TerritoryID), (Year, OnlineOrderFlag), (Year),
  (TerritoryID, OnlineOrderFlag), (TerritoryID), (OnlineOrderFlag), ())
