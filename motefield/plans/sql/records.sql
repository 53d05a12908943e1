records AS (
    SELECT *, event_time::DATE AS event_date, date_trunc('hour', event_time) AS hour_start
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM stored_records)
)
