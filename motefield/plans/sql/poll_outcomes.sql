poll_outcomes AS (
    SELECT poll_id, make_timestamp(epoch_us(p.polled_at)) AS polled_at,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(p.body, '') = '' THEN 'empty_body'
            WHEN g.body IS NULL THEN 'malformed'
            ELSE 'ok'
        END AS outcome,
        coalesce(json_array_length(g.body), 0)::BIGINT AS readings,
        coalesce(strlen(p.body), 0) AS body_bytes
    FROM feed_polls p
    LEFT JOIN good_polls g USING (poll_id)
)
