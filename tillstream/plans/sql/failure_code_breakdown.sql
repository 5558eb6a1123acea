-- Each province's failures by result code.
-- uses: named_recharges
SELECT province, result_code, count(*) AS failures,
    count(*) / sum(count(*)) OVER (PARTITION BY province) AS share,
    coalesce(sum(charge_fee), 0)::DECIMAL(28, 4) AS failed_fee
FROM named_recharges
WHERE province_code <> '' AND NOT is_success
GROUP BY province, result_code
