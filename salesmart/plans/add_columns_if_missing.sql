-- Targets with the attainment columns added as nulls.
SELECT EmployeeID, Target, TargetMonth, CAST(NULL AS DECIMAL(29, 4)) AS TotalSales,
       CAST(NULL AS DECIMAL(29, 4)) AS TotalMargin, CAST(NULL AS BOOLEAN) AS ExceedsTarget
FROM targets
