-- The hundred highest-paying phones of each month and their share of it.
-- uses: payments_valid
SELECT month, phone,
    (row_number() OVER (PARTITION BY month ORDER BY sum(money) DESC, phone))::INT AS place,
    count(*) AS payments,
    sum(money)::DECIMAL(28, 4) AS amount,
    sum(money)::DOUBLE / nullif(sum(sum(money)) OVER (PARTITION BY month), 0)::DOUBLE AS share
FROM payments_valid
WHERE phone IS NOT NULL
GROUP BY month, phone
QUALIFY place <= 100
