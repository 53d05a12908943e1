elements AS (
    SELECT poll_id, polled_at, unnest(items) AS element, generate_subscripts(items, 1) AS element_no
    FROM (SELECT *, json_extract(body, '$[*]') AS items FROM good_polls)
),
feed AS (
    SELECT poll_id, polled_at, element_no, unnest(json_transform(element, '{
        "id": "BIGINT",
        "timestamp": "VARCHAR",
        "location": {
            "id": "BIGINT", "country": "VARCHAR", "latitude": "VARCHAR", "longitude": "VARCHAR", "altitude": "VARCHAR"
        },
        "sensor": {
            "id": "BIGINT", "pin": "VARCHAR",
            "sensor_type": {"id": "BIGINT", "manufacturer": "VARCHAR", "name": "VARCHAR"}
        },
        "sensordatavalues": [{"value_type": "VARCHAR", "value": "VARCHAR"}]
    }'))
    FROM elements
)
