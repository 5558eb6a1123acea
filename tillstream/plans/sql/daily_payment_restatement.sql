-- How the published daily totals change when all later arrivals are merged in.
-- uses: payments_valid
SELECT day,
    (sum(money) FILTER (arrived_at < TIMESTAMP '2024-03-01'))::DECIMAL(28, 4) AS published_amount,
    sum(money)::DECIMAL(28, 4) AS amount,
    count(*) FILTER (arrived_at >= TIMESTAMP '2024-03-01') AS added_payments,
    CASE
        WHEN published_amount IS NULL THEN 'insert'
        WHEN added_payments = 0 THEN 'unchanged'
        ELSE 'update'
    END AS action
FROM payments_valid
GROUP BY day
