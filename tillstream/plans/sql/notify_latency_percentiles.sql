-- The time from request to notification, per province and outcome.
-- uses: named_recharges
WITH waits AS (
    SELECT province, is_success AS succeeded,
        CASE WHEN regexp_matches(request_id, '^\d{14}')
            THEN try_strptime(request_id[:14], '%Y%m%d%H%M%S') END AS requested_at,
        CASE WHEN notified_at >= requested_at
            THEN date_diff('second', requested_at, notified_at) END AS latency
    FROM named_recharges
), groups AS (
    SELECT province, succeeded, count(*) AS orders, count(latency) AS timed,
        avg(latency) AS mean_seconds, list(latency ORDER BY latency NULLS LAST) AS sorted
    FROM waits
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted),
    sorted[(50 * timed + 99) // 100] AS p50_seconds,
    sorted[(95 * timed + 99) // 100] AS p95_seconds,
    sorted[(99 * timed + 99) // 100] AS p99_seconds
FROM groups
