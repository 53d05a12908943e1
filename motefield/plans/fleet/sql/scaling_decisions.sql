WITH RECURSIVE $fleet_points, $group_minutes, $kept_signals
SELECT group_name, decided_at, action, mean_cpu, instances,
    NOT (action = 'scale_out' AND instances >= 5 OR action = 'scale_in' AND instances = 1) AS within_limits
FROM signals
SEMI JOIN kept USING (group_name, decided_at)
