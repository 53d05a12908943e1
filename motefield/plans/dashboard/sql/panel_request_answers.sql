WITH $records, $indexed_records, $record_values,
answers AS (
    SELECT request_id, count(*) AS points, max(value) AS max_value, avg(value) AS mean_value,
        max(event_time) AS last_time
    FROM panel_requests
    JOIN record_values USING (location_id, measure)
    WHERE coalesce(epoch_us(event_time) >= epoch_us(time_from), true)
        AND coalesce(epoch_us(event_time) <= epoch_us(time_to), true)
    GROUP BY request_id
)
SELECT request_id, coalesce(points, 0) AS points, max_value, mean_value, last_time
FROM panel_requests
LEFT JOIN answers USING (request_id)
