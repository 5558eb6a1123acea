-- Top-ups per minute, hour, day and month, with late records in their own buckets.
-- uses: gateway_valid
SELECT grain, date_trunc(grain, request_minute) AS bucket_start, count(*) AS orders,
    count(*) FILTER (is_success) AS successes, sum(fee)::DECIMAL(28, 4) AS fee
FROM (
    SELECT *, unnest(['minute', 'hour', 'day', 'month']) AS grain FROM gateway_valid WHERE is_recharge
)
GROUP BY ALL
