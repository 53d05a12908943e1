WITH $feed_rows, $readings, $measures,
offences AS (
    SELECT row_no, min(measure_no) FILTER (coalesce(value_type, '') = '') AS unnamed,
        min(measure_no) FILTER (number IS NULL) AS unreadable
    FROM measures
    GROUP BY row_no
)
SELECT id, polled_at,
    CASE
        WHEN coalesce(len(sensordatavalues), 0) = 0 THEN 'no_measures'
        WHEN event_time IS NULL THEN 'bad_timestamp'
        WHEN unnamed IS NOT NULL THEN 'bad_name'
        WHEN unreadable IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN event_time IS NOT NULL THEN coalesce(unnamed, unreadable) END AS measure_no,
    count(*) AS copies
FROM readings
LEFT JOIN offences USING (row_no)
WHERE reason IS NOT NULL
GROUP BY ALL
