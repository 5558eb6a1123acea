-- The runs of addresses that no rule covers, with the provinces on either side.
-- uses: ip_range_scan
SELECT coalesce(lag(hi) OVER (ORDER BY lo) + 1, 0) AS gap_lo,
    lo - 1 AS gap_hi,
    lag(province) OVER (ORDER BY lo) AS province_below,
    province AS province_above
FROM (SELECT lo, hi, province FROM ip_range_scan UNION ALL SELECT 4294967296, NULL, NULL)
QUALIFY gap_lo <= gap_hi
