-- The moments at which a phone has paid four or more times within ten minutes.
-- uses: payments_valid
SELECT DISTINCT phone, paid_at,
    count(*) OVER recent AS payments, (sum(money) OVER recent)::DECIMAL(28, 4) AS amount
FROM payments_valid
WHERE phone IS NOT NULL AND paid_at IS NOT NULL
WINDOW recent AS (PARTITION BY phone ORDER BY paid_at RANGE INTERVAL 600 SECOND PRECEDING)
QUALIFY payments >= 4
