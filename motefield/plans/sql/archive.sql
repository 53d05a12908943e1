archive AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            THEN try_cast(left(time_text, 26) AS TIMESTAMP) END AS event_time
    FROM archive_records
)
