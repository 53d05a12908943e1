ends AS (
    SELECT file_name, instance_id, first(v ORDER BY line_no) AS head, last(v ORDER BY line_no) AS tail,
        count(*) AS samples
    FROM valid_lines v
    GROUP BY file_name, instance_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, head.ts ORDER BY head.line_no) - 1 AS earlier FROM ends
),
markers AS (
    SELECT file_name, instance_id, head.ts AS started_at,
        CASE WHEN head.state = 'pending' THEN 0 ELSE head.cpu END AS start_cpu,
        CASE WHEN earlier > 0 THEN 2 * earlier ELSE start_cpu END AS marker_cpu,
        tail.state = 'terminated' AS stopped,
        CASE WHEN stopped THEN tail.ts END AS stopped_at,
        CASE WHEN stopped THEN tail.cpu END AS stop_cpu,
        samples
    FROM ranked
)
