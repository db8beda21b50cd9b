-- Targets with the attainment columns defaulted to zero and false.
SELECT EmployeeID, Target, TargetMonth, CAST(0 AS DECIMAL(29, 4)) AS TotalSales,
       CAST(0 AS DECIMAL(29, 4)) AS TotalMargin, false AS ExceedsTarget
FROM targets
