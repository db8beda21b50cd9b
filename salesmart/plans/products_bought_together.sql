-- Pairs of products that share an order, with their lift.
WITH b AS (SELECT DISTINCT SalesOrderNumber AS o, ProductKey AS p FROM order_lines WHERE ProductKey IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
pairs AS (
    SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
    FROM b a JOIN b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2
)
SELECT product_a, product_b, orders, na.n AS orders_a, nb.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT o) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM pairs JOIN n na ON na.p = product_a JOIN n nb ON nb.p = product_b
