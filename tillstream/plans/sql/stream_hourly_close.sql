-- Hourly top-up figures that close two hours after the hour, and what came too late.
-- uses: gateway_valid
SELECT hour,
    count(*) FILTER (is_success AND NOT is_late) AS orders,
    sum(if(is_late, 0, counted))::DECIMAL(28, 4) AS fee,
    count(*) FILTER (is_late) AS late_records,
    sum(if(is_late, counted, 0))::DECIMAL(28, 4) AS late_fee
FROM (
    SELECT hour, is_success, fee AS counted, arrived_at >= hour + INTERVAL 3 HOUR AS is_late
    FROM gateway_valid
)
GROUP BY hour
