-- A complete map of the address space, with neighbouring rules merged and gaps shown.
-- uses: ip_range_scan, address_gaps
WITH pieces AS (
    SELECT lo, hi, province, 1 AS is_rule FROM ip_range_scan
    UNION ALL
    SELECT gap_lo, gap_hi, '', 0 FROM address_gaps
), numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY lo) - row_number() OVER (PARTITION BY province ORDER BY lo) AS run
    FROM pieces
)
SELECT min(lo) AS lo, max(hi) AS hi, province, sum(is_rule)::BIGINT AS rules
FROM numbered
GROUP BY province, run
