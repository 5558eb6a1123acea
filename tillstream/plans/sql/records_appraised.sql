-- The records of all feeds with their reason and the money that they are worth.
-- uses: gateway_checked, payments_checked, orders_checked
SELECT 'recharge' AS feed, seq, partition_no, arrived_at, payload, reason,
    CASE WHEN reason IS NULL AND is_success THEN charge_fee ELSE 0 END AS worth
FROM gateway_checked
UNION ALL
SELECT 'payment', seq, partition_no, arrived_at, payload, reason, if(reason IS NULL, money, 0)
FROM payments_checked
UNION ALL
SELECT 'order', seq, partition_no, arrived_at, payload, reason, if(reason IS NULL, fee, 0)
FROM orders_checked
