-- The shop's total revenue.
-- uses: orders_valid
SELECT coalesce(sum(fee), 0)::DECIMAL(28, 4) AS amount FROM orders_valid
