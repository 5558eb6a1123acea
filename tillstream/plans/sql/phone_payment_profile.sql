-- The recency, frequency, spend and rhythm of every phone.
-- uses: payments_valid
SELECT phone, count(*) AS payments, sum(money)::DECIMAL(28, 4) AS amount,
    min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
    last(money ORDER BY paid_at, seq) AS last_money,
    median(gap) AS median_gap_seconds, max(gap) AS longest_gap_seconds
FROM (
    SELECT *,
        date_diff('second', lag(paid_at) OVER (PARTITION BY phone ORDER BY paid_at), paid_at) AS gap
    FROM payments_valid
    WHERE phone IS NOT NULL AND paid_at IS NOT NULL
)
GROUP BY phone
