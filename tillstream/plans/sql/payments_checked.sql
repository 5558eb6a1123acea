-- Every payment record with its decoded fields and the reason, if any, why it is invalid.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM payment_log
), fields AS (
    SELECT *, doc ->> 'date' AS date_text, doc ->> 'phoneNum' AS phone, doc ->> 'money' AS money_text
    FROM objects
)
SELECT seq, partition_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload, phone,
    CASE WHEN regexp_full_match(money_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(money_text) AS DECIMAL(18, 4)) END AS money,
    date_text[:10] AS day,
    date_text[:7] AS month,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS paid_at,
    CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN money IS NULL THEN 'bad_amount'
        WHEN coalesce(length(date_text), 0) < 10 THEN 'bad_date'
    END AS reason
FROM fields
