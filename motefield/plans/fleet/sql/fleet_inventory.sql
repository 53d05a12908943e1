WITH $fleet_samples
SELECT e.*, s.state IS NOT NULL AS effective
FROM entries e
LEFT JOIN samples s USING (poll_id, reservation_no, instance_no)
