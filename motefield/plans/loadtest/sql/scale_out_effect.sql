WITH $fleet_samples, $fleet_points, $requests,
observed AS (
    SELECT group_name, ts, value AS cpu FROM cpu_points
    UNION ALL BY NAME
    SELECT group_name, ts, latency_ms FROM requests
)
SELECT instance_id, poll_id, s.group_name, polled_at AS joined_at,
    avg(cpu) FILTER (ts < polled_at) AS cpu_before, avg(cpu) FILTER (ts >= polled_at) AS cpu_after,
    avg(latency_ms) FILTER (ts < polled_at) AS latency_before, avg(latency_ms) FILTER (ts >= polled_at) AS latency_after
FROM (FROM samples WHERE state = 'running' AND previous_state = 'pending') s
LEFT JOIN observed o ON o.group_name = s.group_name
    AND ts >= polled_at - INTERVAL 180 SECOND AND ts < polled_at + INTERVAL 180 SECOND
GROUP BY instance_id, poll_id, s.group_name, polled_at
