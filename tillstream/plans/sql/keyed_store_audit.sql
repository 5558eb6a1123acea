-- The entries of the store's snapshot that disagree with the consumed records.
-- uses: counter_increments, payments_keyed, snapshot_read
WITH figures AS (
    SELECT store_key, list_reduce(
        list({'money': money, 'cnt': 1} ORDER BY seq),
        lambda m, x: {'money': (m.money + x.money) / (m.cnt + 1), 'cnt': m.cnt + 1}
    ) AS figure
    FROM payments_keyed
    WHERE NOT is_new
    GROUP BY store_key
), due AS (
    SELECT store_key, field, value::DOUBLE AS expected FROM counter_increments WHERE NOT is_new
    UNION ALL
    SELECT store_key, unnest(['money', 'cnt']), unnest([figure.money, figure.cnt]) FROM figures
), held AS (
    SELECT store_key, field, count(*) AS n, if(count(*) = count(amount), sum(amount)::DOUBLE, NULL) AS stored
    FROM snapshot_read
    WHERE store_key IN ('bs:facts', 'bs:countPerMin') OR store_key[:5] IN ('work:', 'exam:')
    GROUP BY store_key, field
)
SELECT store_key, field,
    CASE
        WHEN expected IS NULL THEN 'stray'
        WHEN n IS NULL THEN 'missing'
        WHEN stored IS NULL THEN 'unreadable'
        WHEN round(stored - expected, 9) > 0.001 THEN 'too_high'
        WHEN round(expected - stored, 9) > 0.001 THEN 'too_low'
    END AS finding, stored, expected
FROM due FULL JOIN held USING (store_key, field)
WHERE finding IS NOT NULL
