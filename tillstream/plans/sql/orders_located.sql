-- The valid orders with their province under the current rules and under the next edition.
-- uses: orders_valid, rules_checked
SELECT orders_valid.*,
    coalesce(current_rule.province, '') AS province,
    coalesce(next_rule.province, '') AS next_province
FROM orders_valid
LEFT JOIN (FROM rules_checked WHERE reason IS NULL AND edition = 'current') current_rule
    ON ip_num BETWEEN current_rule.lo AND current_rule.hi
LEFT JOIN (FROM rules_checked WHERE reason IS NULL AND edition = 'next') next_rule
    ON ip_num BETWEEN next_rule.lo AND next_rule.hi
