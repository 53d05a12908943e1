WITH $log_lines
SELECT file_name, line_no,
    CASE
        WHEN ts IS NOT NULL THEN 'ok'
        WHEN starts_with(line, 'timestamp,') THEN 'header'
        WHEN line = '' THEN 'blank'
        ELSE 'malformed'
    END AS status,
    ts, instance_id, state, ram, cpu, cpu > 60 AS above_60, cpu < 42 AS below_42
FROM metrics_lines
LEFT JOIN valid_lines USING (file_name, line_no)
