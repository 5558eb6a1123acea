-- The five outputs of the top-up monitor, one row per figure.
-- uses: recharge_totals, messages_per_minute, province_hourly_failures
-- uses: province_order_stats, hourly_flow
WITH outputs AS (
    SELECT 'recharge_totals' AS metric, '' AS province_code, '' AS province, '' AS period,
        ['payment_sum', 'success_count', 'order_count'] AS fields,
        [payment_sum, success_count, order_count]::DECIMAL(28, 4)[] AS figures
    FROM recharge_totals
    UNION ALL
    SELECT 'messages_per_minute', '', '', minute, ['messages'], [messages] FROM messages_per_minute
    UNION ALL
    SELECT 'province_hourly_failures', province_code, province, strftime(hour, '%Y%m%d%H'),
        ['fail_orders'], [fail_orders]
    FROM province_hourly_failures
    UNION ALL
    SELECT 'province_order_stats', '', province, '',
        ['orders', 'fail_orders', 'fail_ratio'], [orders, fail_orders, fail_ratio::DECIMAL(28, 4)]
    FROM province_order_stats
    UNION ALL
    SELECT 'hourly_flow', '', '', strftime(hour, '%Y%m%d%H'), ['orders', 'fee'], [orders, fee]
    FROM hourly_flow
)
SELECT metric, province_code, province, period, unnest(fields) AS field, unnest(figures) AS value
FROM outputs
