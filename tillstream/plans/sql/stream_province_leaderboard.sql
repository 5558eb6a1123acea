-- One cumulative row per province, with its place if it is in the top ten.
-- uses: province_order_stats
SELECT province, orders, fail_orders, fail_ratio,
    round(1000 * (orders - fail_orders) / orders) / 10 AS success_pct,
    CASE WHEN row_number() OVER busiest <= 10 THEN row_number() OVER busiest END::INT AS place
FROM province_order_stats
WINDOW busiest AS (ORDER BY orders DESC, province)
