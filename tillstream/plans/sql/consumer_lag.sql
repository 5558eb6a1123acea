-- The size and age of the backlog behind the stored positions, per topic and partition.
-- uses: records_placed
SELECT topic, partition_no, count(seq) AS records,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(arrived_at) AS oldest_arrival, max(arrived_at) AS newest_arrival
FROM (
    FROM records_placed WHERE is_new
    UNION ALL BY NAME
    FROM start_positions WHERE topic IN ('recharge', 'payment', 'order')
)
GROUP BY topic, partition_no
