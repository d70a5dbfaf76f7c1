-- Runs of four or more empty hours from 06:00 UTC on. Each sale or night hour starts a new run.
WITH hours AS (
    SELECT *, received = 0 AND epoch(hour_start)::BIGINT // 3600 % 24 >= 6 AS silent
    FROM ${hourly_volume_baseline}
), runs AS (
    SELECT *, count(*) FILTER (NOT silent) OVER (PARTITION BY store_id ORDER BY hour_start) AS run
    FROM hours
)
SELECT store_id, min(hour_start) AS run_start, max(hour_start) + INTERVAL 1 HOUR AS run_end,
       count(*)::INT AS silent_hours, sum(expected) AS expected_receipts
FROM runs
WHERE silent
GROUP BY store_id, run
HAVING count(*) >= 4
