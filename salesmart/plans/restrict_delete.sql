-- Products that keep cost bands 1 and 2 from being deleted.
WITH p AS (SELECT ProductKey, CASE WHEN regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(StandardCost, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(regexp_replace(StandardCost, '[^0-9.]', '', 'g') AS DECIMAL(19, 4)) END AS cost FROM products)
SELECT ProductKey, CASE WHEN cost <= 25 THEN 1 ELSE 2 END AS costbreakid
FROM p WHERE cost <= 50
