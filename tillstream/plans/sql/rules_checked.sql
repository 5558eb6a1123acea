-- The lines of both editions of the address rules, with the reason why a line is left out.
WITH lines AS (
    SELECT 'current' AS edition, *, string_split(line_text, '|') AS part FROM ip_rule_lines
    UNION ALL
    SELECT 'next', *, string_split(line_text, '|') FROM ip_rule_update_lines
), parsed AS (
    SELECT edition, line_no, line_text, part[7] AS province,
        CASE WHEN regexp_full_match(part[3], '\d{1,10}') THEN part[3]::BIGINT END AS lo,
        CASE WHEN regexp_full_match(part[4], '\d{1,10}') THEN part[4]::BIGINT END AS hi,
        coalesce(lo <= hi AND hi <= 4294967295 AND province <> '', false) AS well_formed
    FROM lines
)
SELECT *,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN lo <= max(hi) OVER (
            PARTITION BY edition, well_formed ORDER BY lo, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'overlapping'
    END AS reason
FROM parsed
