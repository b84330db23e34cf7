WITH o AS (SELECT DISTINCT SalesOrderID, CustomerID, OrderDate,
                CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4)) AS Due
           FROM order_headers WHERE OrderDate IS NOT NULL),
f AS (SELECT CustomerID, date_trunc('month', min(OrderDate)) AS Cohort FROM o GROUP BY 1),
n AS (SELECT Cohort, count(*) AS Customers FROM f GROUP BY 1)
SELECT CAST(year(f.Cohort) AS INTEGER) AS CohortYear, CAST(month(f.Cohort) AS INTEGER) AS CohortMonth,
       CAST(datediff('month', f.Cohort, date_trunc('month', o.OrderDate)) AS INTEGER) AS MonthsSince,
       any_value(n.Customers) AS CohortCustomers, count(DISTINCT o.CustomerID) AS ActiveCustomers,
       CAST(sum(o.Due) AS DECIMAL(19,4)) AS TotalRevenue
FROM o JOIN f ON o.CustomerID = f.CustomerID JOIN n ON n.Cohort = f.Cohort GROUP BY 1, 2, 3
