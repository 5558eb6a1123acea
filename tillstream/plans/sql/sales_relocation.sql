-- The revenue that moves between provinces under the next edition of the address rules.
-- uses: orders_located
SELECT province AS old_province, next_province AS new_province,
    count(*) AS orders, count(DISTINCT ip_num) AS addresses, sum(fee)::DECIMAL(28, 4) AS amount
FROM orders_located
GROUP BY ALL
