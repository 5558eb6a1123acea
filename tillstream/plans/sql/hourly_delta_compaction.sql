-- The table of per-batch hourly rows after compacting the batches up to a day.
-- uses: gateway_valid
SELECT greatest(arrived_at::DATE, DATE '2024-03-24') AS batch_day, hour,
    count(*) FILTER (is_success) AS orders, sum(fee)::DECIMAL(28, 4) AS fee,
    count(DISTINCT arrived_at::DATE) AS merged_rows
FROM gateway_valid
GROUP BY ALL
