-- Revenue and buyers by province and category, with every subtotal.
-- uses: orders_located
SELECT ['province_kind', 'province', 'kind', 'total'][grouping(province, kind) + 1] AS level,
    province, kind,
    count(*) AS orders, count(DISTINCT buyer) AS buyers, sum(fee)::DECIMAL(28, 4) AS amount
FROM orders_located
GROUP BY CUBE (province, kind)
HAVING count(*) > 0
