WITH $fleet_points,
counted AS (
    SELECT DISTINCT instance_id, metric_name, ts, value
    FROM points
    WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTE
)
$period_means
