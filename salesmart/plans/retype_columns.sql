-- Order lines with typed date, quantity and amounts.
SELECT SalesOrderNumber, CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END AS OrderDate, ProductKey, ResellerKey, EmployeeKey,
       SalesTerritoryKey, CASE WHEN regexp_matches(trim(Quantity), '^-?[0-9]+$') THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS Quantity, CASE WHEN regexp_matches(replace(replace(trim(UnitPrice), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(UnitPrice), '$', ''), ',', '')::DECIMAL(19, 4) END AS UnitPrice,
       CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS Sales, CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS Cost
FROM order_lines
