WITH RECURSIVE $fleet_points,
alerts AS MATERIALIZED (
    SELECT instance_id, ts, max(value) AS cpu
    FROM points
    WHERE metric_name = 'cpu_usage_user' AND value > 60
    GROUP BY ALL
),
kept AS (
    SELECT instance_id, min(ts) AS ts FROM alerts GROUP BY instance_id
    UNION ALL
    SELECT a.instance_id, min(a.ts)
    FROM kept k
    JOIN alerts a ON a.instance_id = k.instance_id AND a.ts >= k.ts + INTERVAL 150 SECOND
    GROUP BY a.instance_id
)
SELECT k.instance_id, k.ts, arg_min(cpu, a.ts) AS cpu, count(*) - 1 AS suppressed
FROM kept k
JOIN alerts a ON a.instance_id = k.instance_id AND a.ts >= k.ts AND a.ts < k.ts + INTERVAL 150 SECOND
GROUP BY ALL
