-- Monthly sales beside the prior month's and the same month a year earlier.
WITH l AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                    '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                  '%B %d, %Y')::DATE END AS d,
           CASE WHEN regexp_matches(replace(replace(trim(Sales), '$', ''), ',', ''),
                                    '^-?[0-9]+(\.[0-9]+)?$')
                THEN replace(replace(trim(Sales), '$', ''), ',', '')::DECIMAL(19, 4) END AS s
    FROM order_lines
), b AS (
    SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 1) AS hi FROM l
), months AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM b
), sold AS (
    SELECT date_trunc('month', d)::DATE AS m, sum(s) AS s FROM l WHERE d IS NOT NULL GROUP BY 1
), cal AS (
    SELECT months.m, CAST(coalesce(sold.s, 0) AS DECIMAL(29, 4)) AS sales
    FROM months LEFT JOIN sold ON sold.m = months.m
)
SELECT c.m AS "month", strftime(c.m, '%b') || '-' || year(c.m) AS MonthName, c.sales,
       p.sales AS prior_month_sales, y.sales AS corresponding_month_sales
FROM cal c
LEFT JOIN cal p ON p.m = (c.m - INTERVAL 1 MONTH)::DATE
LEFT JOIN cal y ON y.m = (c.m - INTERVAL 1 YEAR)::DATE
