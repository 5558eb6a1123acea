-- The fields and types that the two JSON feeds really carry, and since when.
-- uses: records_appraised
SELECT feed, entry.key AS field,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    count(DISTINCT seq) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (
    SELECT feed, seq, arrived_at, if(reason = 'bad_json', '{}', payload) AS doc
    FROM records_appraised
    WHERE feed <> 'order'
), json_each(doc) AS entry
GROUP BY ALL
