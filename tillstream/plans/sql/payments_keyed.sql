-- The valid payments with their phone's store key, and whether each is still to be consumed.
-- uses: payments_valid, records_placed
SELECT 'work:' || coalesce(phone, 'null') || ':' || month AS store_key, seq, money::DOUBLE AS money, is_new
FROM payments_valid JOIN (FROM records_placed WHERE topic = 'payment') USING (seq)
