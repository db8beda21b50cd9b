-- Lines, quantity, sales and margin per product category and subcategory.
WITH l AS (
    SELECT ProductKey,
           CASE WHEN regexp_matches(trim(Quantity), '^-?[0-9]+$')
                THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS q,
           CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s,
           CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS c
    FROM order_lines
)
SELECT p.Category, p.Subcategory, count(*) AS lines, sum(l.q) AS quantity,
       sum(l.s) AS sales, sum(l.s - l.c) AS margin
FROM l JOIN products p ON l.ProductKey = p.ProductKey
GROUP BY p.Category, p.Subcategory
