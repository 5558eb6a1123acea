-- Each day's ten busiest provinces, with their place on the day before.
-- uses: named_recharges
WITH ranked AS (
    SELECT day, province, count(*) AS orders,
        round(1000 * count(*) FILTER (is_success) / count(*)) / 10 AS success_pct,
        (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province))::INT AS place
    FROM named_recharges
    WHERE province_code <> ''
    GROUP BY day, province
)
SELECT today.day, today.province, today.place, yesterday.place AS previous_place,
    today.orders, today.success_pct
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.province = today.province AND yesterday.day = today.day - 1
WHERE today.place <= 10
