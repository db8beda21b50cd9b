-- Lines, sales and margin per month and sales territory.
WITH l AS (
    SELECT SalesTerritoryKey,
           CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                    '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                  '%B %d, %Y')::DATE END AS d,
           CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s,
           CASE WHEN regexp_matches(replace(replace(trim(Cost), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Cost), '$', ''), ',', '')::DECIMAL(19, 4) END AS c
    FROM order_lines
)
SELECT date_trunc('month', l.d)::DATE AS "month", t.SalesTerritoryKey, t.Region, t.Country,
       t."Group", count(*) AS lines, sum(l.s) AS sales, sum(l.s - l.c) AS margin
FROM l JOIN territories t ON l.SalesTerritoryKey = t.SalesTerritoryKey
WHERE l.d IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
