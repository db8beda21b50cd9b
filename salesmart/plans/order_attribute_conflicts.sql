-- Orders whose lines disagree on date, reseller or employee.
WITH l AS (
    SELECT SalesOrderNumber, ResellerKey,
           CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                    '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                  '%B %d, %Y')::DATE END AS d,
           CASE WHEN regexp_matches(trim(EmployeeKey), '^-?[0-9]+$')
                THEN TRY_CAST(trim(EmployeeKey) AS INTEGER) END AS e
    FROM order_lines
)
SELECT SalesOrderNumber, count(*) AS lines, count(DISTINCT d) AS dates,
       count(DISTINCT ResellerKey) AS resellers, count(DISTINCT e) AS employees
FROM l GROUP BY SalesOrderNumber
HAVING count(DISTINCT d) > 1 OR count(DISTINCT ResellerKey) > 1 OR count(DISTINCT e) > 1
