-- The message counters after folding old minutes into hours and older ones into days.
-- uses: gateway_valid
SELECT grain, date_trunc(grain, request_minute) AS bucket_start, count(*) AS messages
FROM (
    SELECT request_minute,
        CASE
            WHEN request_minute < TIMESTAMP '2024-03-11' THEN 'day'
            WHEN request_minute < TIMESTAMP '2024-03-25' THEN 'hour'
            ELSE 'minute'
        END AS grain
    FROM gateway_valid
)
GROUP BY ALL
