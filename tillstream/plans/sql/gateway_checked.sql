-- Every gateway record with its decoded fields and the reason, if any, why it is invalid.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM recharge_log
), fields AS (
    SELECT *,
        doc ->> 'serviceName' AS service_name,
        doc ->> 'bussinessRst' AS result_code,
        doc ->> 'chargefee' AS fee_text,
        doc ->> 'provinceCode' AS province_code,
        doc ->> 'requestId' AS request_id,
        doc ->> 'receiveNotifyTime' AS notify_time
    FROM objects
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fee_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(fee_text) AS DECIMAL(18, 4)) END AS charge_fee,
        CASE WHEN regexp_matches(request_id, '^\d{12}')
            THEN try_strptime(request_id[:12], '%Y%m%d%H%M') END AS request_minute,
        CASE WHEN regexp_full_match(notify_time, '\d{14}')
            THEN try_strptime(notify_time, '%Y%m%d%H%M%S') END AS notified_at,
        service_name = 'reChargeNotifyReq' AS is_recharge,
        is_recharge AND result_code = '0000' AS is_success
    FROM fields
)
SELECT * EXCLUDE (doc, fee_text) REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
    CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN service_name IS NULL THEN 'no_service'
        WHEN request_minute IS NULL THEN 'bad_time'
        WHEN is_recharge AND result_code IS NULL THEN 'no_result'
        WHEN is_success AND charge_fee IS NULL THEN 'bad_amount'
        WHEN is_recharge AND province_code IS NULL THEN 'no_province'
    END AS reason
FROM typed
