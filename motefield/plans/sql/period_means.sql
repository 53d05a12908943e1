SELECT instance_id, time_bucket(INTERVAL 3 MINUTE, ts) AS period_start,
    avg(value) FILTER (metric_name = 'cpu_usage_user') AS cpu,
    avg(value) FILTER (metric_name = 'mem_used_percent') AS ram,
    count(*) FILTER (metric_name = 'cpu_usage_user') AS cpu_points,
    count(*) FILTER (metric_name = 'mem_used_percent') AS ram_points
FROM counted
WHERE value IS NOT NULL AND metric_name IN ('cpu_usage_user', 'mem_used_percent')
GROUP BY ALL
