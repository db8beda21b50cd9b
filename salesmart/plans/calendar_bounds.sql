-- First day of the first order year and last day of the last one.
WITH d AS (SELECT CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END AS d FROM order_lines)
SELECT make_date(year(min(d)), 1, 1) AS start_date, make_date(year(max(d)), 12, 31) AS end_date
FROM d
