WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers),
r AS (SELECT CAST(OrderDate AS DATE) AS Day, count(*) AS N FROM o
      WHERE OrderDate >= TIMESTAMP '2013-12-01 00:00:00' AND OrderDate < TIMESTAMP '2014-01-01 00:00:00' GROUP BY 1),
s AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) AS v(Seq))
SELECT CAST(year(Day) * 10000 + month(Day) * 100 + day(Day) AS BIGINT) AS DateId, CAST(Seq AS INTEGER) AS Seq, CASE Seq
  WHEN 1 THEN 'Starting extract step.'
  WHEN 2 THEN 'Finished extract step. ' || CAST(N AS VARCHAR) || ' rows moved into extract table.'
  WHEN 3 THEN 'Starting transform step.'
  WHEN 4 THEN 'Finished transform step. 1 rows moved into transform table.'
  WHEN 5 THEN 'Starting Load Step.'
  ELSE 'Finished load step. 1 rows moved into load table.' END AS Message
FROM r, s
