-- Revenue per province when the shop job is restarted with the next edition of the rules.
-- uses: orders_located
SELECT if(arrived_at < TIMESTAMP '2024-03-18', province, next_province) AS province,
    count(*) AS orders, sum(fee)::DECIMAL(28, 4) AS amount
FROM orders_located
GROUP BY 1
