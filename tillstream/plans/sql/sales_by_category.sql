-- Revenue per product category.
-- uses: orders_valid
SELECT kind, sum(fee)::DECIMAL(28, 4) AS amount FROM orders_valid GROUP BY kind
