-- Hours in which a province failed far more often than its previous week predicts.
-- uses: code_hours
WITH rated AS (
    SELECT this.province_code, this.hour, this.orders, this.fail_orders,
        sum(earlier.fail_orders) / sum(earlier.orders) AS baseline_rate
    FROM code_hours this
    JOIN code_hours earlier ON earlier.province_code = this.province_code
        AND earlier.hour >= this.hour - INTERVAL 168 HOUR AND earlier.hour < this.hour
    GROUP BY ALL
)
SELECT *,
    (fail_orders - orders * baseline_rate)
        / sqrt(orders * baseline_rate * (1 - baseline_rate)) AS z_score
FROM rated
WHERE baseline_rate > 0 AND baseline_rate < 1 AND fail_orders >= 3 AND z_score > 3.09
