-- Revenue per province of the buyer's address.
-- uses: orders_located
SELECT province, sum(fee)::DECIMAL(28, 4) AS amount FROM orders_located GROUP BY province
