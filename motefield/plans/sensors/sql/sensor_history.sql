WITH $records,
described AS (
    SELECT sensor_id, event_time, struct_pack(
        location_id, country, latitude, longitude, altitude,
        sensor_pin, sensor_type_id, sensor_type_manufacturer, sensor_type_name
    ) AS description
    FROM records
    WHERE sensor_id <> 'None'
),
numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY sensor_id ORDER BY event_time) AS version_no
    FROM (
        SELECT *,
            description IS DISTINCT FROM lag(description) OVER (PARTITION BY sensor_id ORDER BY event_time) AS differs
        FROM described
    )
),
versions AS (
    SELECT sensor_id, version_no, description, min(event_time) AS valid_from, count(*) AS size
    FROM numbered
    GROUP BY ALL
)
SELECT sensor_id, version_no, description.*, valid_from,
    lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY version_no) AS valid_to, size AS records
FROM versions
