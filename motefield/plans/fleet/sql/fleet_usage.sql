WITH $fleet_samples,
sizes AS (
    SELECT group_name, polled_at, poll_id, count(*) FILTER (state = 'running') AS running FROM samples GROUP BY ALL
),
held AS (
    SELECT *, epoch(lead(polled_at, 1, polled_at) OVER by_time - polled_at) / 3600 AS held_hours
    FROM sizes
    WINDOW by_time AS (PARTITION BY group_name ORDER BY polled_at, poll_id)
)
SELECT group_name, sum(held_hours) AS watched_hours, sum(held_hours * running) AS instance_hours,
    max(running) AS peak_instances, 1 - instance_hours / nullif(peak_instances * watched_hours, 0) AS saved_share
FROM held
GROUP BY group_name
