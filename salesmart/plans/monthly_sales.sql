-- Order sales and margin per salesperson identifier and month of the order date.
WITH l AS (
    SELECT SalesOrderNumber,
           CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                    '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                  '%B %d, %Y')::DATE END AS d,
           CASE WHEN regexp_matches(trim(EmployeeKey), '^-?[0-9]+$')
                THEN TRY_CAST(trim(EmployeeKey) AS INTEGER) END AS ek,
           CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s,
           CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS c
    FROM order_lines
), o AS (
    SELECT min(d) AS d, min(ek) AS ek, sum(s) AS ts, sum(c) AS tc
    FROM l GROUP BY SalesOrderNumber
), sp AS (
    SELECT CASE WHEN regexp_matches(trim(EmployeeKey), '^-?[0-9]+$')
                THEN TRY_CAST(trim(EmployeeKey) AS INTEGER) END AS ek, EmployeeID
    FROM salespeople
)
SELECT sp.EmployeeID, date_trunc('month', o.d)::DATE AS TargetMonth,
       sum(o.ts) AS TotalSales, sum(o.ts - o.tc) AS TotalMargin
FROM o JOIN sp ON o.ek = sp.ek
GROUP BY sp.EmployeeID, date_trunc('month', o.d)::DATE
