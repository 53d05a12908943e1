WITH $fleet_samples, $fleet_points, $logged_samples
SELECT group_name, instance_id,
    row_number() OVER (PARTITION BY group_name, instance_id ORDER BY l.polled_at, poll_id) AS sample_no,
    date_trunc('second', l.polled_at) AS logged_at, state, ram, cpu
FROM logged l JOIN fleet_polls USING (poll_id)
