-- Every valid message with its time buckets, outcome flags, counted fee and province.
-- uses: gateway_valid, province_dict_scan
SELECT seq, request_id[:12] AS minute, hour,
    is_recharge::INT AS is_order, is_success::INT AS success, (NOT is_success)::INT AS failed,
    fee::DECIMAL(18, 4) AS fee,
    if(is_recharge, province_code, '') AS province_code,
    if(is_recharge, coalesce(name, ''), '') AS province
FROM gateway_valid LEFT JOIN province_dict_scan ON province_code = code
