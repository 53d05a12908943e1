WITH $requests, $fleet_points, $group_minutes,
observed AS (
    SELECT m.group_name, mean_cpu AS y, count(request_id) / instances AS x
    FROM minutes m
    LEFT JOIN requests r ON r.group_name = m.group_name AND date_trunc('minute', ts) = minute_start
    GROUP BY m.group_name, minute_start, mean_cpu, instances
)
SELECT group_name, count(*) AS observations,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS idle_cpu,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS cpu_per_request,
    CASE WHEN cpu_per_request > 0.000001 THEN (60 - idle_cpu) / cpu_per_request END AS requests_at_60
FROM observed
GROUP BY group_name
