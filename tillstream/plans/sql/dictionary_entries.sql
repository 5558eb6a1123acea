-- The last usable line for each code, in the dictionary (edition 0) and in its update (edition 1).
SELECT edition, part[1] AS code, arg_max(part[2], line_no) AS name
FROM (
    SELECT 0 AS edition, line_no, string_split(line_text, ' ') AS part FROM province_lines
    UNION ALL
    SELECT 1, line_no, string_split(line_text, ' ') FROM province_update_lines
)
WHERE part[1] <> '' AND part[2] <> ''
GROUP BY ALL
