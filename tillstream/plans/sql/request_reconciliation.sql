-- Each day's requests by how their submits and notifications fit together, with their money.
-- uses: gateway_valid
WITH submits AS (
    SELECT day, request_id, count(*) AS sent, max(charge_fee) AS submitted
    FROM gateway_valid
    WHERE service_name = 'topupSubmitReq'
    GROUP BY ALL
), answers AS (
    SELECT day, request_id, count(*) FILTER (is_success) AS successes, sum(fee) AS counted
    FROM gateway_valid
    WHERE is_recharge
    GROUP BY ALL
)
SELECT day,
    CASE
        WHEN successes IS NULL THEN 'unanswered'
        WHEN sent IS NULL THEN 'unsolicited'
        WHEN successes = 0 THEN 'failed'
        WHEN successes > 1 THEN 'counted_twice'
        WHEN counted <> submitted THEN 'amount_mismatch'
        ELSE 'settled'
    END AS finding,
    count(*) AS requests,
    coalesce(sum(submitted), 0)::DECIMAL(28, 4) AS submitted_fee,
    coalesce(sum(counted), 0)::DECIMAL(28, 4) AS counted_fee
FROM submits FULL JOIN answers USING (day, request_id)
GROUP BY day, finding
