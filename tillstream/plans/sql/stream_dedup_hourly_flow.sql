-- The hourly top-up flow with resent messages counted once.
-- uses: gateway_valid
SELECT hour, count(*) AS messages, count(*) FILTER (is_success) AS orders,
    sum(fee)::DECIMAL(28, 4) AS fee
FROM (SELECT DISTINCT payload, hour, is_success, fee FROM gateway_valid)
GROUP BY hour
