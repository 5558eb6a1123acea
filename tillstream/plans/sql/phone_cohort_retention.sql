-- How many phones keep paying in the months after their first payment.
-- uses: payments_valid
WITH dated AS (
    SELECT *, date_trunc('month', min(paid_at) OVER (PARTITION BY phone)) AS joined
    FROM payments_valid
    WHERE phone IS NOT NULL AND paid_at IS NOT NULL
), sizes AS (
    SELECT joined, count(DISTINCT phone) AS cohort_phones FROM dated GROUP BY joined
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, paid_at)::INT AS months_since,
    count(DISTINCT phone) AS active_phones, cohort_phones,
    count(DISTINCT phone) / cohort_phones AS retention, sum(money)::DECIMAL(28, 4) AS amount
FROM dated JOIN sizes USING (joined)
GROUP BY cohort, months_since, cohort_phones
