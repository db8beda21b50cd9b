-- Distinct reseller places lacking a latitude, a longitude or a city shape.
SELECT DISTINCT City, StateProvince, CountryRegion FROM resellers
WHERE Latitude IS NULL OR Longitude IS NULL OR CityShape IS NULL
