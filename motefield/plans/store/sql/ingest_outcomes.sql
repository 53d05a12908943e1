WITH $good_polls, $poll_outcomes, $polled_rows, $readings, $measures, $records,
merged AS (
    SELECT sensor_text AS sensor_id, event_time, polled_at,
        CASE
            WHEN bool_or(coalesce(value_type, '') = '') THEN 'bad_name'
            WHEN bool_or(number IS NULL) THEN 'bad_value'
        END AS fault
    FROM measures
    WHERE event_time IS NOT NULL
    GROUP BY sensor_text, event_time, polled_at
),
offered AS (
    SELECT sensor_id, max(event_time) AS event_time, TIMESTAMP '-infinity' AS polled_at FROM records GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, max(event_time), polled_at FROM merged WHERE fault IS NULL GROUP BY sensor_id, polled_at
),
fates AS (
    SELECT polled_at, 'poll' AS stage, outcome FROM poll_outcomes WHERE outcome <> 'ok'
    UNION ALL
    SELECT polled_at, 'reading', CASE WHEN len(sensordatavalues) > 0 THEN 'bad_timestamp' ELSE 'no_measures' END
    FROM readings
    WHERE coalesce(len(sensordatavalues), 0) = 0 OR event_time IS NULL
    UNION ALL
    SELECT polled_at, 'record', coalesce(fault, CASE WHEN EXISTS (
        FROM offered o WHERE o.sensor_id = m.sensor_id AND o.polled_at < m.polled_at AND o.event_time >= m.event_time
    ) THEN 'not_newer' ELSE 'stored' END)
    FROM merged m
)
SELECT polled_at, stage, outcome, count(*) AS row_count FROM fates GROUP BY ALL
