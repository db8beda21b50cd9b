-- Every day of the order years.
WITH d AS (SELECT CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END AS d FROM order_lines),
b AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM d)
SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS "Date" FROM b WHERE lo IS NOT NULL
