WITH $fleet_samples, $fleet_points, $logged_samples,
valid_lines AS (
    SELECT group_name AS file_name, row_number() OVER (ORDER BY l.polled_at, poll_id, instance_id) AS line_no,
        date_trunc('second', l.polled_at) AS ts, instance_id, state, ram, cpu
    FROM logged l JOIN fleet_polls USING (poll_id)
),
$log_markers
SELECT * RENAME (file_name AS group_name) FROM markers
