-- The manifest of the gateway's backlog after landing it in several batches.
-- uses: gateway_checked
SELECT partition_no, arrived_at::DATE AS arrival_day, count(*) AS records,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM gateway_checked
GROUP BY ALL
