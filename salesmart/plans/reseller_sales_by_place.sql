-- Resellers, lines and sales per reseller place, with the best gazetteer position.
WITH places AS (
    SELECT City, StateProvince, CountryRegion, count(*) AS resellers
    FROM resellers GROUP BY 1, 2, 3
), sold AS (
    SELECT r.City, r.StateProvince, r.CountryRegion, count(*) AS lines,
           sum(CASE WHEN regexp_matches(replace(replace(trim(l.Sales), '$', ''), ',', ''),
                                        '^-?[0-9]+(\.[0-9]+)?$')
                    THEN replace(replace(trim(l.Sales), '$', ''), ',', '')::DECIMAL(19, 4)
               END) AS sales
    FROM order_lines l JOIN resellers r ON l.ResellerKey = r.ResellerKey
    GROUP BY 1, 2, 3
), g AS (
    SELECT lower(trim(city)) AS c, lower(trim(state)) AS s, lower(trim(country)) AS k,
           lat, lon,
           row_number() OVER (PARTITION BY lower(trim(city)), lower(trim(state)),
                                           lower(trim(country))
                              ORDER BY importance DESC NULLS LAST, place_id) AS rn
    FROM gazetteer
)
SELECT p.City, p.StateProvince, p.CountryRegion, p.resellers,
       coalesce(s.lines, 0) AS lines, s.sales, g.lat AS Latitude, g.lon AS Longitude
FROM places p
LEFT JOIN sold s ON s.City IS NOT DISTINCT FROM p.City
    AND s.StateProvince IS NOT DISTINCT FROM p.StateProvince
    AND s.CountryRegion IS NOT DISTINCT FROM p.CountryRegion
LEFT JOIN g ON g.rn = 1 AND g.c = lower(trim(p.City)) AND g.s = lower(trim(p.StateProvince))
    AND g.k = lower(trim(p.CountryRegion))
