-- The malformed and overlapping address rules, with the revenue that a repair would locate.
-- uses: rules_checked, orders_located
SELECT line_no, line.reason, line_text,
    count(seq) AS orders, coalesce(sum(fee), 0)::DECIMAL(28, 4) AS amount
FROM (FROM rules_checked WHERE edition = 'current' AND reason IS NOT NULL) line
LEFT JOIN (FROM orders_located WHERE province = '')
    ON hi <= 4294967295 AND ip_num BETWEEN lo AND hi
GROUP BY line_no, line.reason, line_text
