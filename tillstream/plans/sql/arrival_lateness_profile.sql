-- The records and money that each allowance for lateness would lose.
-- uses: gateway_valid, payments_valid
WITH delays AS (
    SELECT 'recharge' AS feed, epoch_us(arrived_at) - epoch_us(request_minute) AS micros, fee AS worth
    FROM gateway_valid
    UNION ALL
    SELECT 'payment', epoch_us(arrived_at) - epoch_us(paid_at), money
    FROM payments_valid
    WHERE paid_at IS NOT NULL
), judged AS (
    SELECT *, micros > allowance_seconds::BIGINT * 1000000 AS is_late
    FROM (SELECT *, unnest([120, 600, 3600, 21600, 86400, 604800]) AS allowance_seconds FROM delays)
)
SELECT feed, allowance_seconds,
    count(*) FILTER (is_late) AS late_records,
    late_records / count(*) AS late_share,
    sum(if(is_late, worth, 0))::DECIMAL(28, 4) AS late_amount
FROM judged
GROUP BY feed, allowance_seconds
