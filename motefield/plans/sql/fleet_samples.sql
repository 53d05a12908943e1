listings AS (
    SELECT poll_id, make_timestamp(epoch_us(polled_at)) AS polled_at, group_name,
        unnest(reservations).instances AS instances, generate_subscripts(reservations, 1)::INT AS reservation_no
    FROM fleet_polls
),
entries AS (
    SELECT poll_id, reservation_no, generate_subscripts(instances, 1)::INT AS instance_no, polled_at, group_name,
        unnest(instances).instance_id AS instance_id, unnest(instances).state.name AS state
    FROM listings
),
samples AS (
    SELECT *, lag(state) OVER (PARTITION BY instance_id ORDER BY polled_at, poll_id) AS previous_state
    FROM (
        FROM entries
        WHERE instance_id IS NOT NULL AND state IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY poll_id, instance_id ORDER BY reservation_no DESC, instance_no DESC) = 1
    )
)
