measured AS (
    SELECT poll_id, s.instance_id, polled_at, state, coalesce(state <> previous_state, false) AS changed,
        avg(value) FILTER (metric_name = 'mem_used_percent') AS ram,
        avg(value) FILTER (metric_name = 'cpu_usage_user') AS cpu
    FROM samples s
    LEFT JOIN points p ON p.instance_id = s.instance_id
        AND ts BETWEEN polled_at - INTERVAL 180 SECOND AND polled_at AND received_at <= polled_at
    GROUP BY ALL
),
logged AS (
    FROM measured WHERE state = 'pending' OR changed OR (state = 'running' AND ram IS NOT NULL AND cpu IS NOT NULL)
)
