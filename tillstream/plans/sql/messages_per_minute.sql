-- The number of messages of any service per minute.
-- uses: gateway_valid
SELECT request_id[:12] AS minute, count(*) AS messages FROM gateway_valid GROUP BY ALL
