-- The valid gateway messages as a typed table.
-- uses: gateway_valid
SELECT seq, service_name, result_code, charge_fee, province_code, request_id, notify_time,
    request_minute
FROM gateway_valid
