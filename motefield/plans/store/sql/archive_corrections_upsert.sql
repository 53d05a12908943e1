WITH $archive, $records,
corrections AS (
    SELECT *, struct_pack(p1, p2, temperature, humidity, pressure) AS corrected
    FROM archive
    WHERE event_time IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sensor_id, event_time)
),
stored AS (SELECT *, struct_pack(p1, p2, temperature, humidity, pressure) AS original FROM records)
SELECT sensor_id, event_time, coalesce(s.location_id, c.location_id) AS location_id,
    unnest(CASE WHEN c.row_id IS NULL THEN original ELSE corrected END),
    CASE
        WHEN s.location_id IS NULL THEN 'inserted'
        WHEN c.row_id IS NOT NULL AND corrected IS DISTINCT FROM original THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM stored s
FULL JOIN corrections c USING (sensor_id, event_time)
