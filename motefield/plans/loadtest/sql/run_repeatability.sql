WITH $requests,
answered AS (FROM requests WHERE latency_ms IS NOT NULL),
runs AS (
    SELECT group_name, run_id, count(*) AS responses, avg(latency_ms) AS mean_ms,
        lag(run_id) OVER in_order AS previous_run_id, lag(avg(latency_ms)) OVER in_order AS previous_mean_ms
    FROM answered
    GROUP BY group_name, run_id
    WINDOW in_order AS (PARTITION BY group_name ORDER BY min(ts), run_id)
),
pooled AS (
    SELECT r.group_name, r.run_id, latency_ms, a.run_id = r.run_id AS is_own
    FROM runs r
    JOIN answered a ON a.group_name = r.group_name AND a.run_id IN (r.run_id, r.previous_run_id)
    WHERE previous_run_id IS NOT NULL
),
gaps AS (
    SELECT group_name, run_id, abs(
        count(*) FILTER (is_own) OVER so_far / count(*) FILTER (is_own) OVER whole
        - count(*) FILTER (NOT is_own) OVER so_far / count(*) FILTER (NOT is_own) OVER whole
    ) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY group_name, run_id), so_far AS (PARTITION BY group_name, run_id ORDER BY latency_ms)
)
SELECT r.*, max(gap) AS distance FROM runs r LEFT JOIN gaps USING (group_name, run_id) GROUP BY ALL
