-- Failed top-ups per province code and hour.
-- uses: code_hours
SELECT province_code, province, hour, fail_orders FROM code_hours
