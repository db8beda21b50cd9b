-- Distinct reseller places lacking a city shape.
SELECT DISTINCT City, StateProvince, CountryRegion FROM resellers WHERE CityShape IS NULL
