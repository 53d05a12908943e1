WITH $feed_rows, $readings, $measures,
ordered AS (
    SELECT *, CASE WHEN number IS NOT NULL THEN value_type END AS usable, (polled_at, id, measure_no) AS arrival
    FROM measures
    WHERE event_time IS NOT NULL
)
SELECT sensor_text AS sensor_id, event_time, event_time::DATE AS event_date,
    arg_min(number, arrival) FILTER (usable = 'P1') AS p1,
    arg_min(number, arrival) FILTER (usable = 'P2') AS p2,
    arg_min(number, arrival) FILTER (usable = 'temperature') AS temperature,
    arg_min(number, arrival) FILTER (usable = 'humidity') AS humidity,
    arg_min(number, arrival) FILTER (usable = 'pressure') AS pressure,
    count(DISTINCT id) AS readings
FROM ordered
GROUP BY ALL
