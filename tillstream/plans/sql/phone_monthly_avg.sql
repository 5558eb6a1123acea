-- The mean payment and the number of payments per phone and month.
-- uses: payments_valid
SELECT month, phone, sum(money)::DOUBLE / count(*) AS avg_money, count(*) AS cnt
FROM payments_valid
GROUP BY month, phone
