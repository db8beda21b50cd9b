-- Unsigned numeric value of each distinct product cost text.
SELECT DISTINCT StandardCost AS text,
       CASE WHEN regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'),
                                '^[0-9]*\.?[0-9]*$')
             AND regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'), '[0-9]')
            THEN CAST(regexp_replace(StandardCost, '[^0-9.]', '', 'g') AS DECIMAL(19, 4))
       END AS cost
FROM products WHERE StandardCost IS NOT NULL
