-- Reseller coordinates from the best gazetteer row of the exact same place.
WITH g AS (
    SELECT city, state, country, lat, lon,
           row_number() OVER (PARTITION BY city, state, country
                              ORDER BY importance DESC NULLS LAST, place_id) AS rn
    FROM gazetteer
)
SELECT r.ResellerKey, r.BusinessType, r.Reseller, r.City, r.StateProvince, r.CountryRegion,
       CASE WHEN g.city IS NOT NULL THEN g.lat ELSE r.Latitude END AS Latitude,
       CASE WHEN g.city IS NOT NULL THEN g.lon ELSE r.Longitude END AS Longitude,
       r.CityShape
FROM resellers r
LEFT JOIN g ON g.rn = 1 AND g.city = r.City AND g.state = r.StateProvince
    AND g.country = r.CountryRegion
