-- Runs of hours in which at least half of a province's top-ups failed.
-- uses: code_hours
SELECT province_code, province, min(hour) AS started_at, count(*)::INT AS hours,
    sum(orders)::BIGINT AS orders, sum(fail_orders)::BIGINT AS fail_orders
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY province_code ORDER BY hour)) AS run
    FROM code_hours
    WHERE orders >= 5 AND 2 * fail_orders >= orders
)
GROUP BY province_code, province, run
