-- Child key values with no parent row, per constraint.
WITH fk AS (
    SELECT 'FK_Sales_Product' AS constraint_name, l.ProductKey AS key_value
    FROM order_lines l WHERE l.ProductKey IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductKey = l.ProductKey)
    UNION ALL
    SELECT 'FK_Sales_Reseller', l.ResellerKey FROM order_lines l WHERE l.ResellerKey IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM resellers r WHERE r.ResellerKey = l.ResellerKey)
    UNION ALL
    SELECT 'FK_Sales_Employee', l.EmployeeKey FROM order_lines l WHERE l.EmployeeKey IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM salespeople s WHERE s.EmployeeKey = l.EmployeeKey)
    UNION ALL
    SELECT 'FK_Sales_Territory', l.SalesTerritoryKey FROM order_lines l
    WHERE l.SalesTerritoryKey IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM territories t WHERE t.SalesTerritoryKey = l.SalesTerritoryKey)
)
SELECT constraint_name, key_value, count(*) AS rows FROM fk GROUP BY 1, 2
