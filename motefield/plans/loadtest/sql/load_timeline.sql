WITH $requests, $fleet_points, $group_minutes,
traffic AS (
    SELECT group_name, date_trunc('minute', ts) AS minute_start, count(*) AS sent, count(DISTINCT user_id) AS users,
        quantile_cont(latency_ms, 0.95) AS p95_ms
    FROM requests
    GROUP BY ALL
)
SELECT group_name, minute_start, coalesce(sent, 0) AS requests, coalesce(users, 0) AS users, p95_ms, mean_cpu,
    coalesce(instances, 0) AS instances
FROM traffic
FULL JOIN minutes USING (group_name, minute_start)
