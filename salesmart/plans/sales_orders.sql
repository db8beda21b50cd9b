-- Order summaries: one row per order number over all landed lines.
WITH l AS (
    SELECT SalesOrderNumber, ProductKey,
           CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                    '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                  '%B %d, %Y')::DATE END AS d,
           CASE WHEN regexp_matches(trim(EmployeeKey), '^-?[0-9]+$')
                THEN TRY_CAST(trim(EmployeeKey) AS INTEGER) END AS ek,
           CASE WHEN regexp_matches(trim(Quantity), '^-?[0-9]+$')
                THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS q,
           CASE WHEN regexp_matches(replace(replace(trim(UnitPrice), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(UnitPrice), '$', ''), ',', '')::DECIMAL(19, 4) END AS p,
           CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s,
           CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS c
    FROM order_lines
)
SELECT SalesOrderNumber, min(d) AS OrderDate, count(ProductKey) AS OrderedProducts,
       min(ek) AS EmployeeKey, sum(q) AS OrderedQuantity, sum(p) AS TotalPrice,
       sum(s) AS TotalSales, sum(c) AS TotalCost, sum(s) - sum(c) AS TotalMargin
FROM l GROUP BY SalesOrderNumber
