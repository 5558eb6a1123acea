-- Top-up business and shop revenue side by side, per day and province.
-- uses: named_recharges, orders_located
WITH top_ups AS (
    SELECT day, province,
        count(*) AS recharges, count(*) FILTER (NOT is_success) AS failures, sum(fee) AS fee
    FROM named_recharges
    GROUP BY ALL
), shop AS (
    SELECT arrived_at::DATE AS day, province, count(*) AS orders, sum(fee) AS amount
    FROM orders_located
    GROUP BY ALL
)
SELECT day, province,
    coalesce(recharges, 0) AS recharges,
    coalesce(failures, 0) AS fail_orders,
    coalesce(fee, 0)::DECIMAL(28, 4) AS recharge_fee,
    coalesce(orders, 0) AS shop_orders,
    coalesce(amount, 0)::DECIMAL(28, 4) AS shop_amount
FROM top_ups FULL JOIN shop USING (day, province)
