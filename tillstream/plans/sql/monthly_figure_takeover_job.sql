-- The order-dependent figure per phone key, continued from an earlier consumer's store.
-- uses: payments_keyed, snapshot_read
WITH opening AS (
    SELECT store_key, sum(try_cast(value AS DOUBLE)) FILTER (field = 'money') AS money,
        sum(try_cast(value AS DOUBLE)) FILTER (field = 'cnt') AS cnt
    FROM snapshot_read
    WHERE amount IS NOT NULL AND starts_with(store_key, 'work:') AND store_key <> 'work:DayPayment'
    GROUP BY store_key
), steps AS (
    SELECT store_key, NULL AS seq, money, cnt FROM opening WHERE money IS NOT NULL AND cnt > 0 AND cnt = floor(cnt)
    UNION ALL
    SELECT store_key, seq, money, 1 FROM payments_keyed WHERE is_new
), figures AS (
    SELECT store_key, list_reduce(
        list({'money': money, 'cnt': cnt} ORDER BY seq NULLS FIRST),
        lambda m, x: {'money': (m.money + x.money) / (m.cnt + 1), 'cnt': m.cnt + 1}
    ) AS figure
    FROM steps
    GROUP BY store_key
)
SELECT store_key, unnest(['money', 'cnt']) AS field, unnest([figure.money, figure.cnt]) AS value FROM figures
