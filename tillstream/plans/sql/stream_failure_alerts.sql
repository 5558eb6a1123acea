-- The sliding hours in which at least half of a province's top-ups failed.
-- uses: named_recharges
SELECT province_code, province,
    time_bucket(INTERVAL 15 MINUTE, request_minute) - to_minutes(back) AS window_start,
    count(*) AS orders, count(*) FILTER (NOT is_success) AS fail_orders
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM named_recharges WHERE province_code <> '')
GROUP BY ALL
HAVING orders >= 5 AND 2 * fail_orders >= orders
