-- The province statistics of each day's arrivals.
-- uses: named_recharges
SELECT arrived_at::DATE AS batch_day, province, count(*) AS orders,
    round(10 * count(*) FILTER (NOT is_success) / count(*)) / 10 AS fail_ratio,
    count(*) FILTER (NOT is_success) AS fail_orders
FROM named_recharges
WHERE province_code <> ''
GROUP BY ALL
