-- The ten provinces with the most top-up orders, with their success rates.
-- uses: stream_province_leaderboard
SELECT place, province, orders, success_pct FROM stream_province_leaderboard WHERE place <= 10
