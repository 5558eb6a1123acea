-- The number and amount of successful top-ups per hour.
-- uses: gateway_valid
SELECT hour, count(*) FILTER (is_success) AS orders, sum(fee)::DECIMAL(28, 4) AS fee
FROM gateway_valid
GROUP BY hour
