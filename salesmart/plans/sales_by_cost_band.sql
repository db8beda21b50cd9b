-- Lines, quantity, sales and margin per product cost band.
WITH p AS (
    SELECT ProductKey,
           CASE WHEN regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'),
                                    '^[0-9]*\.?[0-9]*$')
                 AND regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'), '[0-9]')
                THEN CAST(regexp_replace(StandardCost, '[^0-9.]', '', 'g') AS DECIMAL(19, 4))
           END AS cost
    FROM products
), banded AS (
    SELECT ProductKey,
           CASE WHEN cost <= 25 THEN 1 WHEN cost <= 50 THEN 2 WHEN cost <= 100 THEN 3
                WHEN cost <= 300 THEN 4 WHEN cost <= 500 THEN 5 WHEN cost <= 750 THEN 6
                WHEN cost <= 1000 THEN 7 WHEN cost > 1000 THEN 8 END AS costbreakid
    FROM p
), names AS (
    SELECT * FROM (VALUES (1, '0 to 25'), (2, '25 to 50'), (3, '50 to 100'),
                          (4, '100 to 300'), (5, '300 to 500'), (6, '500 to 750'),
                          (7, '750 to 1000'), (8, 'over 1000')) AS v(costbreakid, costbreak)
), l AS (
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
SELECT b.costbreakid, n.costbreak, count(*) AS lines, sum(l.q) AS quantity,
       sum(l.s) AS sales, sum(l.s - l.c) AS margin
FROM l JOIN banded b ON l.ProductKey = b.ProductKey
LEFT JOIN names n ON n.costbreakid = b.costbreakid
GROUP BY b.costbreakid, n.costbreak
