-- One current row of failed top-ups per province name and hour.
-- uses: code_hours
SELECT province, hour, sum(fail_orders)::BIGINT AS fail_orders FROM code_hours GROUP BY ALL
