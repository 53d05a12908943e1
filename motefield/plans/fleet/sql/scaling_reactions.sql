WITH RECURSIVE $fleet_points, $group_minutes, $kept_signals, $fleet_samples,
decisions AS (
    FROM signals
    SEMI JOIN kept USING (group_name, decided_at)
    WHERE action = 'scale_out' AND instances < 5 OR action = 'scale_in' AND instances > 1
),
moves AS (
    SELECT DISTINCT group_name, polled_at AS happened_at, instance_id,
        CASE
            WHEN state = 'pending' AND previous_state IS DISTINCT FROM 'pending' THEN 'scale_out'
            WHEN previous_state IS NULL AND epoch_us(polled_at) > watched_from THEN 'scale_out'
            WHEN previous_state = 'running' AND state IN ('shutting-down', 'terminated') THEN 'scale_in'
        END AS action
    FROM samples
    JOIN (SELECT group_name, min(epoch_us(polled_at)) AS watched_from FROM fleet_polls GROUP BY ALL) USING (group_name)
),
events AS (
    SELECT *, row_number() OVER in_order AS place, sum(if(instance_id IS NULL, 1, -1)) OVER in_order AS unanswered
    FROM (FROM moves UNION ALL BY NAME SELECT group_name, action, decided_at AS happened_at FROM decisions)
    WINDOW in_order AS (PARTITION BY group_name, action ORDER BY happened_at, instance_id NULLS FIRST)
)
SELECT d.group_name, d.happened_at AS decided_at, d.action, arg_min(m.instance_id, m.place) AS instance_id,
    min(m.happened_at) AS reacted_at, epoch(reacted_at - d.happened_at) AS delay_s
FROM events d
LEFT JOIN events m ON m.group_name = d.group_name AND m.action = d.action AND m.place > d.place
    AND m.unanswered < d.unanswered AND m.happened_at <= d.happened_at + INTERVAL 10 MINUTE
WHERE d.instance_id IS NULL
GROUP BY d.group_name, d.happened_at, d.action
