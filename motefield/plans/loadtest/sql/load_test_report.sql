WITH $requests
SELECT run_id, count(*) AS requests, count(latency_ms) AS responses,
    quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms,
    coalesce(round(p95_ms, 6) <= 75 AND round(p99_ms, 6) <= 100, false) AS passed,
    avg(CASE WHEN latency_ms <= 100 THEN 1 WHEN latency_ms <= 400 THEN 0.5 WHEN latency_ms > 400 THEN 0 END) AS apdex
FROM requests
GROUP BY run_id
