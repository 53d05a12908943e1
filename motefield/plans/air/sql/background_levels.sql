WITH RECURSIVE clipped AS (
    SELECT location_id, list(p1) AS remaining, avg(p1) AS mean, stddev_pop(p1) AS spread, count(*) AS total, 0 AS passes
    FROM stored_records
    WHERE p1 IS NOT NULL
    GROUP BY location_id
    UNION ALL
    SELECT location_id, list(p1), avg(p1), stddev_pop(p1), total, passes + 1
    FROM (SELECT * EXCLUDE (remaining), len(remaining) AS size, unnest(remaining) AS p1 FROM clipped)
    WHERE abs(p1 - mean) <= 3 * spread + 0.000001
    GROUP BY location_id, total, passes, size
    HAVING count(*) < size
)
SELECT location_id, mean AS background, spread, len(remaining) AS kept, total - kept AS discarded, passes AS rounds
FROM clipped
QUALIFY passes = max(passes) OVER (PARTITION BY location_id)
