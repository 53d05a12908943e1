WITH $fleet_samples
SELECT instance_id, poll_id, group_name, polled_at, previous_state AS from_state, state AS to_state,
    epoch(polled_at - lag(polled_at) OVER (PARTITION BY instance_id ORDER BY polled_at, poll_id)) AS held_s
FROM samples
WHERE state IS DISTINCT FROM previous_state
QUALIFY held_s IS NOT NULL
