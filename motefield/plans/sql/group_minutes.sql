minutes AS (
    SELECT group_name, date_trunc('minute', ts) AS minute_start, avg(value) AS mean_cpu,
        count(DISTINCT instance_id) AS instances
    FROM cpu_points
    GROUP BY ALL
)
