-- Daily line count and sales over the calendar of order years; empty days are zero.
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
    SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM l
), days AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS "Date" FROM b
), daily AS (
    SELECT d, count(*) AS n, sum(s) AS s FROM l WHERE d IS NOT NULL GROUP BY d
)
SELECT days."Date", isodow(days."Date") IN (6, 7) AS Weekend,
       coalesce(daily.n, 0) AS lines, CAST(coalesce(daily.s, 0) AS DECIMAL(29, 4)) AS sales
FROM days LEFT JOIN daily ON daily.d = days."Date"
