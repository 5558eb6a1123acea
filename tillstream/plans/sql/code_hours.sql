-- The recharges and failures of each province code and hour.
-- uses: named_recharges
SELECT province_code, province, hour,
    count(*) AS orders, count(*) FILTER (NOT is_success) AS fail_orders
FROM named_recharges
WHERE province_code <> ''
GROUP BY ALL
