-- The usable address rules.
-- uses: rules_checked
SELECT line_no, lo, hi, province FROM rules_checked WHERE edition = 'current' AND reason IS NULL
