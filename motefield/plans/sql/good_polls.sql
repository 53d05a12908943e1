good_polls AS (
    SELECT poll_id, make_timestamp(epoch_us(polled_at)) AS polled_at, body
    FROM feed_polls
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
)
