WITH $log_lines, $log_markers
SELECT * FROM markers
