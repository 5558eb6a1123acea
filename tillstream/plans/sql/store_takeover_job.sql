-- The counters of an earlier consumer's store, continued from its positions.
-- uses: counter_increments, snapshot_read
SELECT store_key, field, sum(value)::DECIMAL(28, 4) AS value
FROM (
    SELECT store_key, field, value FROM counter_increments WHERE is_new
    UNION ALL
    SELECT store_key, field, amount FROM snapshot_read
    WHERE amount IS NOT NULL
        AND store_key IN ('bs:facts', 'bs:countPerMin', 'work:DayPayment', 'exam:fee', 'exam:kindFee', 'exam:prov')
)
GROUP BY store_key, field
