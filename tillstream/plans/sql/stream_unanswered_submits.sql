-- The submitted top-ups that got no notification within an hour.
-- uses: gateway_valid
SELECT seq, request_id, arrived_at, province_code, charge_fee
FROM gateway_valid submit
WHERE service_name = 'topupSubmitReq' AND NOT EXISTS (
    FROM gateway_valid answer
    WHERE answer.is_recharge AND answer.request_id = submit.request_id
        AND answer.arrived_at
            BETWEEN submit.arrived_at - INTERVAL 1 HOUR AND submit.arrived_at + INTERVAL 1 HOUR
)
