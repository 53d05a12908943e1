split_lines AS (SELECT *, string_split(line, ',') AS field FROM metrics_lines),
valid_lines AS (
    SELECT file_name, line_no, try_cast(field[1] AS TIMESTAMP) AS ts, field[2] AS instance_id, field[3] AS state,
        try_cast(field[4] AS DOUBLE) AS ram, try_cast(field[5] AS DOUBLE) AS cpu
    FROM split_lines
    WHERE ts IS NOT NULL AND regexp_full_match(line, concat(
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d,[^,]+,[^,]+',
        '(,( *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *)?){2}'
    ))
)
