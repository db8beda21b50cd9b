-- Every order line with the labels of its product, reseller, salesperson and territory.
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
             THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END AS OrderDate,
        CASE WHEN regexp_matches(trim(Quantity), '^-?[0-9]+$') THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS Quantity,
        CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$')
             THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS Sales,
        CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$')
             THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS Cost)
    FROM order_lines
), costs AS (
    SELECT *, TRY_CAST(nullif(regexp_replace(StandardCost, '[^0-9.]', '', 'g'), '') AS DECIMAL(19, 4)) AS c FROM products
)
SELECT l.SalesOrderNumber, l.OrderDate, strftime(l.OrderDate, '%b-%Y') AS MonthName,
       'Q' || quarter(l.OrderDate) || '-' || year(l.OrderDate) AS QuarterName,
       p.Product, p.Subcategory, p.Category,
       CASE WHEN c <= 25 THEN 1 WHEN c <= 50 THEN 2 WHEN c <= 100 THEN 3 WHEN c <= 300 THEN 4 WHEN c <= 500 THEN 5
            WHEN c <= 750 THEN 6 WHEN c <= 1000 THEN 7 WHEN c > 1000 THEN 8 END AS costbreakid,
       r.Reseller, r.BusinessType, r.City, r.StateProvince, r.CountryRegion, e.Salesperson, e.Title,
       t.Region, t.Country, t."Group", l.Quantity, l.Sales, l.Cost, l.Sales - l.Cost AS Margin
FROM typed l
LEFT JOIN costs p ON p.ProductKey = l.ProductKey
LEFT JOIN resellers r ON r.ResellerKey = l.ResellerKey
LEFT JOIN salespeople e ON e.EmployeeKey = l.EmployeeKey
LEFT JOIN territories t ON t.SalesTerritoryKey = l.SalesTerritoryKey
