-- The valid recharges with the name of their province.
-- uses: gateway_valid, province_dict_scan
SELECT gateway_valid.*, coalesce(name, '') AS province
FROM gateway_valid LEFT JOIN province_dict_scan ON province_code = code
WHERE is_recharge
