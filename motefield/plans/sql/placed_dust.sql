placed AS (
    SELECT *, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
    FROM records
    WHERE p1 >= 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
