-- Daily totals with month-to-date and trailing seven-day sums.
-- uses: payments_valid
SELECT *,
    (sum(amount) OVER (PARTITION BY date_trunc('month', day) ORDER BY day))::DECIMAL(28, 4)
        AS month_to_date,
    (sum(amount) OVER (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(28, 4) AS last_7_days
FROM (
    SELECT paid_at::DATE AS day, count(*) AS payments, sum(money)::DECIMAL(28, 4) AS amount
    FROM payments_valid
    WHERE paid_at IS NOT NULL
    GROUP BY 1
)
