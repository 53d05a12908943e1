WITH $requests,
marked AS (SELECT *, ts = min(ts) OVER (PARTITION BY run_id, user_id) AS is_arrival FROM requests)
SELECT phase_id, p.run_id, phase_name, coalesce(arrival_rate * duration_s, 0) AS planned_users,
    count(DISTINCT user_id) FILTER (is_arrival) AS new_users, count(request_id) AS requests,
    avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.95) AS p95_ms
FROM load_phases p
LEFT JOIN marked r ON r.run_id = p.run_id
    AND epoch_us(ts) >= epoch_us(started_at) AND epoch_us(ts) < epoch_us(started_at) + duration_s::BIGINT * 1000000
GROUP BY ALL
