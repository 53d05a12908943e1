WITH $requests
SELECT run_id, date_trunc('minute', ts) AS minute_start, count(*) AS requests, count(*) - count(latency_ms) AS timeouts,
    count(*) FILTER (latency_ms <= 100) AS satisfied,
    count(*) FILTER (latency_ms > 100 AND latency_ms <= 400) AS tolerating,
    count(*) FILTER (latency_ms > 400) AS frustrated,
    (satisfied + tolerating / 2) / nullif(count(latency_ms), 0) AS apdex
FROM requests
GROUP BY run_id, minute_start
