-- Order lines with their line key.
SELECT *, coalesce(SalesOrderNumber, '') || '.' || coalesce(ProductKey, '') AS SalesOrderKey
FROM order_lines
