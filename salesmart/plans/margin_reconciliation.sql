-- Orders whose summed line margins differ from their summed sales minus summed costs.
WITH l AS (
    SELECT SalesOrderNumber,
           CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s,
           CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS c
    FROM order_lines
), o AS (
    SELECT SalesOrderNumber, count(*) AS lines, sum(s - c) AS line_margin,
           sum(s) - sum(c) AS order_margin
    FROM l GROUP BY SalesOrderNumber
)
SELECT * FROM o WHERE line_margin IS DISTINCT FROM order_margin
