-- The valid gateway messages with their hour, day and counted fee.
-- uses: gateway_checked
SELECT *,
    date_trunc('hour', request_minute) AS hour,
    request_minute::DATE AS day,
    CASE WHEN is_success THEN charge_fee ELSE 0 END AS fee
FROM gateway_checked
WHERE reason IS NULL
