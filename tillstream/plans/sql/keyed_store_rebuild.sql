-- The keyed store after recomputing every running figure from the logs.
-- uses: recharge_totals, messages_per_minute, payment_totals_job, order_revenue_job
SELECT * FROM payment_totals_job
UNION ALL SELECT store_key, field, value::DOUBLE FROM order_revenue_job
UNION ALL SELECT 'bs:facts', 'paymentSum', payment_sum::DOUBLE FROM recharge_totals
UNION ALL SELECT 'bs:facts', 'orderSucCount', success_count FROM recharge_totals
UNION ALL SELECT 'bs:facts', 'orderCount', order_count FROM recharge_totals
UNION ALL SELECT 'bs:countPerMin', minute, messages FROM messages_per_minute
