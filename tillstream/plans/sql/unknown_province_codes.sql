-- The province codes in the feed that the dictionary lacks.
-- uses: named_recharges
SELECT province_code, count(*) AS orders, count(*) FILTER (NOT is_success) AS fail_orders,
    sum(fee)::DECIMAL(28, 4) AS fee, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM named_recharges
WHERE province_code <> '' AND province = ''
GROUP BY province_code
