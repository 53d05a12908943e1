WITH $feed_rows, $readings,
compared AS (
    SELECT *, EXISTS (
        FROM readings e
        WHERE e.sensor_text = r.sensor_text AND e.polled_at < r.polled_at AND e.event_time > r.event_time
    ) AS overtaken
    FROM readings r
)
SELECT polled_at, count(*) AS row_count, count(DISTINCT id) AS readings,
    count(*) FILTER (is_first_sighting) AS new_readings,
    count(*) FILTER (is_first_sighting AND event_time > polled_at) AS future,
    count(*) FILTER (is_first_sighting AND overtaken) AS out_of_order,
    median(epoch(polled_at - event_time)) FILTER (is_first_sighting) AS median_age_s
FROM compared
GROUP BY polled_at
