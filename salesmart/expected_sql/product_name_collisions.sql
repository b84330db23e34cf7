SELECT lower(regexp_replace(Name, '^\s+|\s+$', '', 'g')) AS NameKey, CAST(count(*) AS BIGINT) AS Products,
       min(ProductID) AS FirstProductId FROM products GROUP BY 1 HAVING count(*) >= 2
