WITH $requests, $fleet_points
SELECT request_id, r.group_name, r.ts, latency_ms, count(value) AS points, avg(value) AS mean_cpu, max(value) AS max_cpu
FROM (FROM requests WHERE latency_ms IS NULL OR latency_ms > 100) r
LEFT JOIN (FROM cpu_points WHERE received_at BETWEEN ts AND ts + INTERVAL 120 SECOND) p
    ON p.group_name = r.group_name AND p.ts BETWEEN r.ts - INTERVAL 60 SECOND AND r.ts
GROUP BY ALL
