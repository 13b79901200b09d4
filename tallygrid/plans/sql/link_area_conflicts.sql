WITH RECURSIVE bearers AS (
    SELECT id AS area_code, area_name FROM master_area WHERE id IS NOT NULL
    UNION
    SELECT area_code, area_name FROM dim_area WHERE area_code IS NOT NULL
), reached(area_code, other) AS (
    SELECT DISTINCT area_code, area_code FROM bearers
    UNION
    SELECT reached.area_code, far.area_code
    FROM reached
    JOIN bearers near ON near.area_code = reached.other
    JOIN bearers far ON far.area_name = near.area_name
    WHERE near.area_name <> '--EMPTY VALUE DATA--'
)
SELECT area_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY area_code
