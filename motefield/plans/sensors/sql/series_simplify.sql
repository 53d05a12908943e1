WITH RECURSIVE dust AS MATERIALIZED (
    SELECT sensor_id, {
        'place': row_number() OVER (PARTITION BY sensor_id ORDER BY event_time), 't': epoch_us(event_time), 'v': p1
    } AS p
    FROM stored_records
    WHERE p1 IS NOT NULL
),
stretches AS (
    SELECT sensor_id, min(p) AS a, max(p) AS b FROM dust GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, unnest([a, worst]), unnest([worst, b])
    FROM (
        SELECT sensor_id, a, b, arg_min(p, (-error, p.place)) AS worst
        FROM (
            SELECT s.*, p, round(abs(p.v - (a.v + (b.v - a.v) * (p.t - a.t) / (b.t - a.t))), 6) AS error
            FROM stretches s
            JOIN dust d ON d.sensor_id = s.sensor_id AND p.place > a.place AND p.place < b.place
        )
        GROUP BY sensor_id, a, b
        HAVING max(error) > 5
    )
),
kept AS (SELECT DISTINCT sensor_id, unnest([a, b]) AS p FROM stretches)
SELECT sensor_id, make_timestamp(p.t) AS event_time, p.v AS p1,
    coalesce(lead(p.place) OVER (PARTITION BY sensor_id ORDER BY p.place) - p.place - 1, 0) AS skipped
FROM kept
