-- Top-ups by day and province, with all subtotals.
-- uses: named_recharges
SELECT ['day_province', 'day', 'province', 'total'][grouping(day, province) + 1] AS level,
    day, province,
    count(*) AS orders,
    count(*) FILTER (NOT is_success) AS fail_orders,
    count(DISTINCT request_id) AS requests,
    sum(fee)::DECIMAL(28, 4) AS fee
FROM named_recharges
GROUP BY CUBE (day, province)
HAVING count(*) > 0
