-- Each distinct order date and target month text with the date it names.
WITH t AS (SELECT OrderDate AS text FROM order_lines UNION SELECT TargetMonth FROM targets)
SELECT text, CASE WHEN regexp_matches(regexp_replace(trim(text), '^[A-Za-z]+, ', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(regexp_replace(trim(text), '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END AS date FROM t WHERE text IS NOT NULL
