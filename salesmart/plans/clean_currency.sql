-- Each distinct money text of order lines and targets with its signed amount.
WITH t AS (SELECT UnitPrice AS text FROM order_lines UNION SELECT Sales FROM order_lines
           UNION SELECT Cost FROM order_lines UNION SELECT Target FROM targets)
SELECT text, CASE WHEN regexp_matches(replace(replace(trim(text), '$', ''), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') THEN replace(replace(trim(text), '$', ''), ',', '')::DECIMAL(19, 4) END AS amount FROM t WHERE text IS NOT NULL
