-- The five products with the highest revenue in each province.
-- uses: orders_located
SELECT province, product,
    (row_number() OVER (PARTITION BY province ORDER BY sum(fee) DESC, product))::INT AS place,
    count(*) AS orders, sum(fee)::DECIMAL(28, 4) AS amount
FROM orders_located
GROUP BY province, product
QUALIFY place <= 5
