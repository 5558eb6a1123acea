-- Each hour's top-ups against the same hour a day and a week earlier.
-- uses: hourly_flow
SELECT this.*, day_before.fee AS fee_day_before, week_before.fee AS fee_week_before,
    (this.fee - week_before.fee)::DOUBLE / nullif(week_before.fee, 0)::DOUBLE AS week_change
FROM hourly_flow this
LEFT JOIN hourly_flow day_before ON day_before.hour = this.hour - INTERVAL 24 HOUR
LEFT JOIN hourly_flow week_before ON week_before.hour = this.hour - INTERVAL 168 HOUR
