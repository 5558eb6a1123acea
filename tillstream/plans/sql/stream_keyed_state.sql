-- The order-dependent figure per phone and month, carried from batch to batch.
-- uses: phone_monthly_recurrence
SELECT * FROM phone_monthly_recurrence
