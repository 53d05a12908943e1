points AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM fleet_metrics
),
cpu_points AS (
    FROM points WHERE metric_name = 'cpu_usage_user' AND value IS NOT NULL AND group_name IS NOT NULL
)
