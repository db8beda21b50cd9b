-- Each product's cleaned cost and its cost band.
WITH p AS (SELECT ProductKey, CASE WHEN regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(regexp_replace(StandardCost, '[^0-9.]', '', 'g') AS DECIMAL(19, 4)) END AS cost FROM products)
SELECT ProductKey, cost,
       CASE WHEN cost <= 25 THEN 1 WHEN cost <= 50 THEN 2 WHEN cost <= 100 THEN 3
            WHEN cost <= 300 THEN 4 WHEN cost <= 500 THEN 5 WHEN cost <= 750 THEN 6
            WHEN cost <= 1000 THEN 7 WHEN cost > 1000 THEN 8 END AS costbreakid
FROM p
