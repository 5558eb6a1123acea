-- What the records before, and those from, the stored positions add to each counter.
-- uses: records_placed, gateway_valid, payments_valid, orders_located
WITH parts(topic, seq, store_key, field, value) AS (
    SELECT 'recharge', seq, 'bs:facts', 'paymentSum', fee FROM gateway_valid
    UNION ALL SELECT 'recharge', seq, 'bs:facts', 'orderSucCount', 1 FROM gateway_valid WHERE is_success
    UNION ALL SELECT 'recharge', seq, 'bs:facts', 'orderCount', 1 FROM gateway_valid
        WHERE service_name = 'reChargeNotifyReq'
    UNION ALL SELECT 'recharge', seq, 'bs:countPerMin', request_id[:12], 1 FROM gateway_valid
    UNION ALL SELECT 'payment', seq, 'work:DayPayment', day, money FROM payments_valid
    UNION ALL SELECT 'order', seq, 'exam:fee', 'allFee', fee FROM orders_located
    UNION ALL SELECT 'order', seq, 'exam:kindFee', kind, fee FROM orders_located
    UNION ALL SELECT 'order', seq, 'exam:prov', province, fee FROM orders_located
)
SELECT is_new, store_key, field, sum(value) AS value
FROM (
    SELECT is_new, store_key, field, value FROM parts JOIN records_placed USING (topic, seq)
    UNION ALL
    SELECT is_new, 'bs:facts', unnest(['paymentSum', 'orderSucCount', 'orderCount']), 0
    FROM (VALUES (true), (false)) sides(is_new)
)
GROUP BY ALL
