-- The valid payments.
-- uses: payments_checked
SELECT * FROM payments_checked WHERE reason IS NULL
