-- Targets, months exceeded, total target and total sales per salesperson and year.
WITH l AS (SELECT SalesOrderNumber, CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END AS d, CASE WHEN regexp_matches(trim(EmployeeKey), '^-?[0-9]+$') THEN TRY_CAST(trim(EmployeeKey) AS INTEGER) END AS ek,
                  CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s, CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS c FROM order_lines),
o AS (SELECT min(d) AS d, min(ek) AS ek, sum(s) AS ts, sum(c) AS tc
      FROM l GROUP BY SalesOrderNumber),
sp AS (SELECT CASE WHEN regexp_matches(trim(EmployeeKey), '^-?[0-9]+$') THEN TRY_CAST(trim(EmployeeKey) AS INTEGER) END AS ek, EmployeeID FROM salespeople),
mo AS (SELECT sp.EmployeeID, date_trunc('month', o.d)::DATE AS tm, sum(o.ts) AS ts
       FROM o JOIN sp ON o.ek = sp.ek GROUP BY 1, 2),
t AS (SELECT EmployeeID, CASE WHEN regexp_matches(replace(replace(trim(Target), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Target), '$', ''), ',', '')::DECIMAL(19, 4) END AS tg, CASE WHEN regexp_matches(regexp_replace(trim(TargetMonth), '^[A-Za-z]+, ', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(regexp_replace(trim(TargetMonth), '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END AS tm FROM targets),
a AS (SELECT t.EmployeeID, t.tg, t.tm, coalesce(mo.ts, 0) AS ts,
             coalesce(mo.EmployeeID IS NOT NULL AND coalesce(mo.ts, 0) > t.tg, false) AS ex
      FROM t LEFT JOIN mo ON t.EmployeeID = mo.EmployeeID AND t.tm = mo.tm)
SELECT EmployeeID, year(tm)::INT AS year, count(*) AS targets, count(*) FILTER (WHERE ex) AS exceeded,
       sum(tg) AS total_target, sum(ts) AS total_sales
FROM a GROUP BY 1, 2
