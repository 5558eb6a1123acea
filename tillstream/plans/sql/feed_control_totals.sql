-- Per feed and arrival day: records, rejects, repeats and their money.
-- uses: records_appraised
SELECT feed, arrived_at::DATE AS arrival_day,
    count(*) AS records,
    count(reason) AS rejected,
    count(*) FILTER (is_repeat) AS repeats,
    sum(worth)::DECIMAL(28, 4) AS amount,
    sum(if(is_repeat, worth, 0))::DECIMAL(28, 4) AS repeat_amount
FROM (
    SELECT *, reason IS NULL AND seq > min(seq) OVER (PARTITION BY feed, payload) AS is_repeat
    FROM records_appraised
)
GROUP BY ALL
