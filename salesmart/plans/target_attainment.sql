-- Target attainment: every target row with its month's order sales and margin per
-- salesperson identifier, and whether sales strictly exceeded the target.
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
    SELECT SalesOrderNumber, min(d) AS d, min(ek) AS ek, sum(s) AS ts, sum(c) AS tc
    FROM l GROUP BY SalesOrderNumber
), sp AS (
    SELECT CASE WHEN regexp_matches(trim(EmployeeKey), '^-?[0-9]+$')
                THEN TRY_CAST(trim(EmployeeKey) AS INTEGER) END AS ek,
           EmployeeID
    FROM salespeople
), m AS (
    SELECT sp.EmployeeID, date_trunc('month', o.d)::DATE AS tm,
           sum(o.ts) AS ts, sum(o.ts - o.tc) AS tmg
    FROM o JOIN sp ON o.ek = sp.ek
    GROUP BY sp.EmployeeID, date_trunc('month', o.d)::DATE
), t AS (
    SELECT EmployeeID,
           CASE WHEN regexp_matches(replace(replace(trim(Target), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Target), '$', ''), ',', '')::DECIMAL(19, 4) END AS tg,
           CASE WHEN regexp_matches(regexp_replace(trim(TargetMonth), '^[A-Za-z]+, ', ''),
                                    '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                THEN try_strptime(regexp_replace(trim(TargetMonth), '^[A-Za-z]+, ', ''),
                                  '%B %d, %Y')::DATE END AS tm
    FROM targets
)
SELECT t.EmployeeID,
       t.tg AS Target,
       t.tm AS TargetMonth,
       CAST(coalesce(m.ts, 0) AS DECIMAL(29, 4)) AS TotalSales,
       CAST(coalesce(m.tmg, 0) AS DECIMAL(30, 4)) AS TotalMargin,
       coalesce(m.EmployeeID IS NOT NULL AND coalesce(m.ts, 0) > t.tg, false) AS ExceedsTarget
FROM t LEFT JOIN m ON t.EmployeeID = m.EmployeeID AND t.tm = m.tm
