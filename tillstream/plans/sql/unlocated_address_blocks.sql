-- The gaps in the address rules from which orders come.
-- uses: orders_valid, address_gaps
SELECT gap_lo, gap_hi, province_below, province_above,
    count(*) AS orders, count(DISTINCT ip_num) AS addresses, sum(fee)::DECIMAL(28, 4) AS amount
FROM orders_valid JOIN address_gaps ON ip_num BETWEEN gap_lo AND gap_hi
GROUP BY ALL
