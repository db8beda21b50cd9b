-- Order lines left after deleting clothing products and Mexican resellers.
SELECT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM products p
                  WHERE p.Category = 'Clothing' AND p.ProductKey = l.ProductKey)
  AND NOT EXISTS (SELECT 1 FROM resellers r
                  WHERE r.CountryRegion = 'Mexico' AND r.ResellerKey = l.ResellerKey)
