-- The shopping sessions of each address, with their revenue.
-- uses: orders_valid
WITH marked AS (
    SELECT *,
        arrived_at > lag(arrived_at) OVER (PARTITION BY ip_num ORDER BY arrived_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM orders_valid
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip_num ORDER BY arrived_at) AS number
    FROM marked
)
SELECT ip_num, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
    count(*) AS orders, sum(fee)::DECIMAL(28, 4) AS amount
FROM numbered
GROUP BY ip_num, number
