-- The ledger of three batches of 100 payments per partition, followed by batches of 1200.
-- uses: records_appraised
SELECT if(place < 300, 1 + place // 100, 4 + (place - 300) // 1200) AS batch_no, partition_no, count(*) AS records,
    min(seq) AS first_seq, max(seq) + 1 AS next_seq, sum(worth)::DECIMAL(28, 4) AS amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY seq) - 1 AS place
    FROM records_appraised
    WHERE feed = 'payment'
)
GROUP BY batch_no, partition_no
