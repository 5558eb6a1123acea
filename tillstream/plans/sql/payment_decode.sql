-- The valid payments as a typed table, with day and month keys.
-- uses: payments_valid
SELECT seq, phone, money, day, month, paid_at FROM payments_valid
