-- The rows of the store's snapshot, with their value as an amount where it is one.
SELECT *, CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(trim(value) AS DECIMAL(18, 4)) END AS amount
FROM store_snapshot
