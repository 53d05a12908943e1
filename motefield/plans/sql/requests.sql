requests AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM load_requests
)
