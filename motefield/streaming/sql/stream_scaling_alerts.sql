WITH RECURSIVE $fleet_points,
minutes AS (
    SELECT group_name, date_trunc('minute', ts) AS minute_start, avg(value) AS mean_cpu
    FROM cpu_points
    WHERE received_at BETWEEN ts AND ts + INTERVAL 120 SECOND
    GROUP BY ALL
),
$kept_signals
SELECT group_name, decided_at, action, mean_cpu FROM signals SEMI JOIN kept USING (group_name, decided_at)
