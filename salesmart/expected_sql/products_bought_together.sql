WITH h AS (SELECT DISTINCT d.SalesOrderID, d.ProductID FROM order_details d
           WHERE d.SalesOrderID IN (SELECT SalesOrderID FROM order_headers)
             AND d.ProductID IN (SELECT ProductID FROM products)),
s AS (SELECT ProductID, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.ProductID AS A, b.ProductID AS B, count(*) AS n FROM h a JOIN h b ON a.SalesOrderID = b.SalesOrderID
      WHERE a.ProductID < b.ProductID GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT p.A AS ProductIdA, p.B AS ProductIdB, p.n AS Orders, x.n AS OrdersA, y.n AS OrdersB,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT SalesOrderID) FROM h) / (CAST(x.n AS DOUBLE) * y.n) AS Lift
FROM p JOIN s x ON x.ProductID = p.A JOIN s y ON y.ProductID = p.B
