-- Sales per salesperson and assigned territory, with the territory's share of the
-- salesperson's sales across all territories.
WITH l AS (
    SELECT EmployeeKey, SalesTerritoryKey,
           CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s
    FROM order_lines WHERE EmployeeKey IS NOT NULL AND SalesTerritoryKey IS NOT NULL
), p AS (
    SELECT EmployeeKey, SalesTerritoryKey, count(*) AS lines, sum(s) AS sales
    FROM l GROUP BY 1, 2
), t AS (
    SELECT *, sum(sales) OVER (PARTITION BY EmployeeKey) AS total FROM p
)
SELECT EmployeeKey, SalesTerritoryKey, lines, sales,
       CASE WHEN total <> 0 THEN CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM t
WHERE EXISTS (SELECT 1 FROM salesperson_territories a
              WHERE a.EmployeeKey = t.EmployeeKey AND a.SalesTerritoryKey = t.SalesTerritoryKey)
