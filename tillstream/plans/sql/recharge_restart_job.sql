-- Hourly top-up totals after a planned stop and a crash between a write and its progress.
-- uses: gateway_valid
SELECT hour, count(*) AS messages, count(*) FILTER (is_recharge) AS order_count,
    count(*) FILTER (is_success) AS success_count, sum(fee)::DECIMAL(28, 4) AS payment_sum
FROM gateway_valid
GROUP BY hour
