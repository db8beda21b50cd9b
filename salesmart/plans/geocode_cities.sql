-- Best gazetteer candidate for each place pending geocoding.
WITH places AS (
    SELECT DISTINCT City, StateProvince, CountryRegion FROM resellers
    WHERE Latitude IS NULL OR Longitude IS NULL OR CityShape IS NULL
), g AS (
    SELECT lower(trim(city)) AS c, lower(trim(state)) AS s, lower(trim(country)) AS k,
           lat, lon, place_id,
           row_number() OVER (PARTITION BY lower(trim(city)), lower(trim(state)),
                                           lower(trim(country))
                              ORDER BY importance DESC NULLS LAST, place_id) AS rn
    FROM gazetteer
)
SELECT p.City, p.StateProvince, p.CountryRegion, g.lat AS Latitude, g.lon AS Longitude,
       g.place_id
FROM places p
LEFT JOIN g ON g.rn = 1 AND g.c = lower(trim(p.City)) AND g.s = lower(trim(p.StateProvince))
    AND g.k = lower(trim(p.CountryRegion))
