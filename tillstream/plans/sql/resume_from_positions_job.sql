-- The new positions after taking all feeds over from an earlier consumer.
-- uses: records_appraised
SELECT topic, partition_no,
    count(*) FILTER (is_new) AS records,
    coalesce(sum(worth) FILTER (is_new), 0)::DECIMAL(28, 4) AS amount,
    coalesce(max(seq + 1) FILTER (is_new), max(next_seq)) AS next_seq
FROM (
    SELECT *, seq >= coalesce(next_seq, seq) AS is_new
    FROM (SELECT feed AS topic, * FROM records_appraised)
    FULL JOIN start_positions USING (topic, partition_no)
)
GROUP BY topic, partition_no
