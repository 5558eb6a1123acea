-- The keyed store of daily payment totals and each phone's monthly mean.
-- uses: payments_valid
WITH phones AS (
    SELECT 'work:' || coalesce(phone, 'null') || ':' || month AS store_key,
        count(*) AS cnt, sum(money)::DOUBLE AS amount
    FROM payments_valid
    GROUP BY 1
)
SELECT 'work:DayPayment' AS store_key, day AS field, sum(money)::DOUBLE AS value
FROM payments_valid
GROUP BY day
UNION ALL
SELECT store_key, 'cnt', cnt FROM phones
UNION ALL
SELECT store_key, 'money', amount / cnt FROM phones
