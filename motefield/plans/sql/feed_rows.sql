feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at) FROM feed_readings
)
