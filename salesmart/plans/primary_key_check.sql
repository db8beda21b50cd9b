-- Null or repeated key values of the five keyed tables.
WITH k AS (
    SELECT 'Product' AS table_name, ProductKey AS key_value FROM products
    UNION ALL SELECT 'Region', SalesTerritoryKey FROM territories
    UNION ALL SELECT 'Reseller', ResellerKey FROM resellers
    UNION ALL SELECT 'Salesperson', EmployeeKey FROM salespeople
    UNION ALL SELECT 'Sales', coalesce(SalesOrderNumber, '') || '.' || coalesce(ProductKey, '')
    FROM order_lines
)
SELECT table_name, key_value, count(*) AS rows
FROM k GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
