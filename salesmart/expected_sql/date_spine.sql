WITH b AS (SELECT min(CAST(OrderDate AS DATE)) AS lo, max(CAST(OrderDate AS DATE)) AS hi FROM order_headers)
SELECT CAST(g.ts AS DATE) AS Date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(ts) WHERE b.lo IS NOT NULL
