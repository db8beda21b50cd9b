-- Order lines booked outside the salesperson's assigned territories.
SELECT l.EmployeeKey, l.SalesTerritoryKey, count(*) AS lines,
       count(DISTINCT l.SalesOrderNumber) AS orders
FROM order_lines l
WHERE l.EmployeeKey IS NOT NULL AND l.SalesTerritoryKey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM salesperson_territories a
                  WHERE a.EmployeeKey = l.EmployeeKey
                    AND a.SalesTerritoryKey = l.SalesTerritoryKey)
GROUP BY l.EmployeeKey, l.SalesTerritoryKey
