-- The top-ups that move between province names under the updated dictionary.
-- uses: named_recharges, dictionary_entries
SELECT province AS old_province, coalesce(name, province) AS new_province,
    count(*) AS orders,
    count(*) FILTER (NOT is_success) AS fail_orders,
    sum(fee)::DECIMAL(28, 4) AS fee
FROM named_recharges LEFT JOIN dictionary_entries ON code = province_code AND edition = 1
WHERE province_code <> ''
GROUP BY ALL
