WITH $fleet_points, $group_minutes,
kinds AS (
    SELECT *, CASE WHEN round(mean_cpu, 6) > 60 THEN 'high' WHEN round(mean_cpu, 6) < 42 THEN 'low' END AS kind,
        CASE kind WHEN 'high' THEN 3 WHEN 'low' THEN 15 END AS needed
    FROM minutes
),
islands AS (
    SELECT *,
        minute_start - to_minutes(row_number() OVER (PARTITION BY group_name, kind ORDER BY minute_start)) AS island
    FROM kinds
)
SELECT group_name, min(minute_start) AS start_time, kind, min(minute_start) + to_minutes(needed) AS alarm_at,
    max(minute_start) + INTERVAL 1 MINUTE AS end_time, count(*) AS minute_count, avg(mean_cpu) AS mean_cpu
FROM islands
GROUP BY group_name, kind, needed, island
HAVING count(*) >= needed
