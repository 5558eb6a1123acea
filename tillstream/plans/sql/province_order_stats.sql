-- Top-up orders, failures and the failure ratio of every province.
-- uses: named_recharges
SELECT province, count(*) AS orders,
    round(10 * count(*) FILTER (NOT is_success) / count(*)) / 10 AS fail_ratio,
    count(*) FILTER (NOT is_success) AS fail_orders
FROM named_recharges
WHERE province_code <> ''
GROUP BY province
