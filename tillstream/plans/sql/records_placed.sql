-- The records of all feeds, and whether each lies at or after the stored positions.
-- uses: records_appraised
SELECT * EXCLUDE (next_seq), seq >= coalesce(next_seq, seq) AS is_new
FROM (SELECT feed AS topic, * FROM records_appraised)
LEFT JOIN start_positions USING (topic, partition_no)
