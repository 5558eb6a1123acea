-- The valid orders.
-- uses: orders_checked
SELECT * FROM orders_checked WHERE reason IS NULL
