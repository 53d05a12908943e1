signals AS (
    SELECT *, minute_start + INTERVAL 1 MINUTE AS decided_at,
        CASE
            WHEN count(*) FILTER (round(mean_cpu, 6) > 60) OVER (by_time RANGE INTERVAL 2 MINUTE PRECEDING) = 3
                THEN 'scale_out'
            WHEN count(*) FILTER (round(mean_cpu, 6) < 42) OVER (by_time RANGE INTERVAL 14 MINUTE PRECEDING) = 15
                THEN 'scale_in'
        END AS action
    FROM minutes
    WINDOW by_time AS (PARTITION BY group_name ORDER BY minute_start)
    QUALIFY action IS NOT NULL
),
kept AS (
    SELECT group_name, min(decided_at) AS decided_at FROM signals GROUP BY group_name
    UNION ALL
    SELECT s.group_name, min(s.decided_at)
    FROM kept k
    JOIN signals s ON s.group_name = k.group_name AND s.decided_at >= k.decided_at + INTERVAL 150 SECOND
    GROUP BY s.group_name
)
