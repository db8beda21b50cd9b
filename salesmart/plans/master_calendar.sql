-- The sixteen-column master calendar over every year with a parsed order date.
WITH d AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                    '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                THEN try_strptime(regexp_replace(trim(OrderDate), '^[A-Za-z]+, ', ''),
                                  '%B %d, %Y')::DATE END AS d
    FROM order_lines
), b AS (
    SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM d
), days AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS "Date" FROM b
)
SELECT "Date",
       dayofyear("Date")::INT AS DayNumber,
       strftime("Date", '%a') AS DayOfWeek,
       isodow("Date") IN (6, 7) AS Weekend,
       weekofyear("Date")::INT AS WeekNumber,
       'Week ' || weekofyear("Date") || '-' || year("Date") AS WeekName,
       month("Date")::INT AS "Month",
       strftime("Date", '%b') || '-' || year("Date") AS MonthName,
       'Q' || quarter("Date") AS Quarter,
       'Q' || quarter("Date") || '-' || year("Date") AS QuarterName,
       CASE WHEN weekofyear("Date") > 1
            THEN 'Week ' || (weekofyear("Date") - 1) || '-' || year("Date")
            ELSE 'Week 52-' || (year("Date") - 1) END AS PriorWeek,
       strftime(("Date" - INTERVAL 1 MONTH)::DATE, '%b') || '-'
           || year(("Date" - INTERVAL 1 MONTH)::DATE) AS PriorMonth,
       'Q' || quarter(("Date" - INTERVAL 3 MONTH)::DATE) || '-'
           || year(("Date" - INTERVAL 3 MONTH)::DATE) AS PriorQuarter,
       'Week ' || weekofyear("Date") || '-' || (year("Date") - 1) AS CorrespondingWeek,
       strftime(("Date" - INTERVAL 1 YEAR)::DATE, '%b') || '-'
           || year(("Date" - INTERVAL 1 YEAR)::DATE) AS CorrespondingMonth,
       'Q' || quarter("Date") || '-' || (year("Date") - 1) AS CorrespondingQuarter
FROM days
