WITH $fleet_samples
SELECT instance_id, last(group_name ORDER BY polled_at, poll_id) AS group_name,
    last(s.state ORDER BY polled_at, poll_id) AS state,
    max(polled_at) FILTER (s.state IS DISTINCT FROM previous_state) AS state_since,
    min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) FILTER (s.state <> previous_state) AS changes
FROM samples s
GROUP BY instance_id
