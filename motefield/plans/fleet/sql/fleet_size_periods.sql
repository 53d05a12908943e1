WITH $fleet_samples,
sizes AS (
    SELECT group_name, polled_at, poll_id, count(*) FILTER (state = 'running') AS running
    FROM samples
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY group_name ORDER BY polled_at, poll_id) AS period_no
    FROM (
        SELECT *,
            running IS DISTINCT FROM lag(running) OVER (PARTITION BY group_name ORDER BY polled_at, poll_id) AS differs
        FROM sizes
    )
)
SELECT group_name, period_no, running, min(polled_at) AS start_time,
    lead(min(polled_at)) OVER (PARTITION BY group_name ORDER BY period_no) AS end_time, count(*) AS polls
FROM numbered
GROUP BY group_name, period_no, running
