-- The network's top-up amount, successful orders and all orders.
-- uses: gateway_valid
SELECT coalesce(sum(fee), 0)::DECIMAL(28, 4) AS payment_sum,
    count(*) FILTER (is_success) AS success_count,
    count(*) FILTER (is_recharge) AS order_count
FROM gateway_valid
