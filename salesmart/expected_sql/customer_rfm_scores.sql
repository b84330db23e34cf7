WITH o AS (SELECT DISTINCT SalesOrderID, CustomerID, OrderDate,
                CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4)) AS Due
           FROM order_headers WHERE OrderDate IS NOT NULL),
c AS (SELECT CustomerID, CAST(max(OrderDate) AS DATE) AS LastOrderDate, count(*) AS Orders,
             CAST(sum(Due) AS DECIMAL(19,4)) AS TotalRevenue FROM o GROUP BY 1)
SELECT CustomerID, LastOrderDate, Orders, TotalRevenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY LastOrderDate) - 1) // count(*) OVER () AS INTEGER) AS RecencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY Orders) - 1) // count(*) OVER () AS INTEGER) AS FrequencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY TotalRevenue) - 1) // count(*) OVER () AS INTEGER) AS MonetaryScore
FROM c
