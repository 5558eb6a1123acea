-- The manifest of the message archive after filling it in two loads.
-- uses: gateway_valid
SELECT day AS request_day, count(*) AS records,
    count(*) FILTER (arrived_at >= TIMESTAMP '2024-03-25') AS second_run_records,
    count(*) FILTER (is_recharge) AS recharges, sum(fee)::DECIMAL(28, 4) AS fee,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM gateway_valid
GROUP BY day
