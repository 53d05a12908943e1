WITH $requests
SELECT run_id, endpoint, count(*) AS requests, count(*) - count(latency_ms) AS timeouts,
    count(*) FILTER (status_code >= 400) AS errors,
    min(latency_ms) AS min_ms, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
FROM requests
GROUP BY ALL
