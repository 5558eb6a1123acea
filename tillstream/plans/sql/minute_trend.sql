-- Orders for every minute, with a moving average and a running daily count.
-- uses: gateway_valid
WITH grid AS (
    SELECT unnest(range(day::TIMESTAMP, (day + 1)::TIMESTAMP, INTERVAL 1 MINUTE)) AS minute
    FROM (SELECT DISTINCT day FROM gateway_valid)
), counted AS (
    SELECT minute, count(seq) AS messages, count(*) FILTER (is_recharge) AS orders
    FROM grid LEFT JOIN gateway_valid ON request_minute = minute
    GROUP BY minute
)
SELECT *,
    sum(orders) OVER (ORDER BY minute RANGE INTERVAL 14 MINUTE PRECEDING) / 15 AS avg_orders_15,
    (sum(orders) OVER (PARTITION BY minute::DATE ORDER BY minute))::BIGINT AS day_orders
FROM counted
