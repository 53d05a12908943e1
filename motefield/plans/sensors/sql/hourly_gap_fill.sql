WITH $records,
measured AS (
    SELECT sensor_id, hour_start, avg(p1) AS p1
    FROM records
    WHERE p1 >= 0 AND sensor_id <> 'None'
    GROUP BY ALL
),
grid AS (
    SELECT sensor_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM measured
    GROUP BY sensor_id
),
framed AS (
    SELECT g.*, a.p1 AS before, b.p1 AS after, datediff('hour', a.hour_start, g.hour_start) AS step,
        datediff('hour', a.hour_start, b.hour_start) AS steps
    FROM grid g
    ASOF JOIN measured a ON g.sensor_id = a.sensor_id AND g.hour_start >= a.hour_start
    ASOF JOIN measured b ON g.sensor_id = b.sensor_id AND g.hour_start <= b.hour_start
)
SELECT sensor_id, hour_start,
    CASE WHEN steps = 0 THEN before WHEN steps <= 7 THEN before + (after - before) * step / steps END AS p1,
    CASE WHEN steps = 0 THEN 'measured' WHEN steps <= 7 THEN 'filled' ELSE 'missing' END AS origin
FROM framed
