-- Each request's current outcome after merging the notifications in two loads.
-- uses: gateway_valid
SELECT request_id, seq, result_code, province_code, charge_fee, notified_at,
    count(*) OVER (PARTITION BY request_id) AS notifications
FROM gateway_valid
WHERE is_recharge
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY notified_at DESC NULLS LAST, seq DESC) = 1
