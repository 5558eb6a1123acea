-- The amount paid per day.
-- uses: payments_valid
SELECT day, sum(money)::DECIMAL(28, 4) AS amount FROM payments_valid GROUP BY day
