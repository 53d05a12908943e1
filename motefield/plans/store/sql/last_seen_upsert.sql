WITH $feed_rows, $readings, $records,
offers AS (
    SELECT sensor_id, NULL AS polled_at, max(event_time) AS offered FROM records GROUP BY sensor_id
    UNION ALL
    SELECT sensor_text, polled_at, max(event_time) FROM readings WHERE event_time IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, max(offered) OVER (
        PARTITION BY sensor_id ORDER BY polled_at NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held
    FROM offers
)
SELECT sensor_id, max(offered) FILTER (polled_at IS NULL) AS stored_ts, max(offered) AS last_ts,
    count(polled_at) FILTER (held IS NULL OR offered > held) AS writes
FROM compared
GROUP BY sensor_id
