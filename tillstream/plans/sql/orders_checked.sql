-- Every order record with its decoded fields and the reason, if any, why it is invalid.
WITH fields AS (
    SELECT *, string_split(payload, ' ') AS part FROM order_log
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(part[2], '\d{1,3}(\.\d{1,3}){3}')
            THEN string_split(part[2], '.')::BIGINT[] END AS octet
    FROM fields
)
SELECT seq, partition_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
    part[1] AS buyer, part[2] AS ip, part[3] AS kind, part[4] AS product,
    CASE WHEN list_max(octet) <= 255
        THEN ((octet[1] * 256 + octet[2]) * 256 + octet[3]) * 256 + octet[4] END AS ip_num,
    CASE WHEN regexp_full_match(part[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(part[5] AS DECIMAL(18, 4)) END AS fee,
    CASE
        WHEN payload IS NULL OR len(string_split(rtrim(payload, ' '), ' ')) < 5 THEN 'too_few_fields'
        WHEN ip_num IS NULL THEN 'bad_ip'
        WHEN fee IS NULL THEN 'bad_amount'
    END AS reason
FROM typed
