-- Each order line's sales, cost and margin.
SELECT SalesOrderNumber, ProductKey, CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS Sales, CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS Cost,
       CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END - CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS Margin
FROM order_lines
