-- Weekly sales per square metre as reported, and on the mean of the areas in force on its days.
WITH entered AS (
    FROM store_size_history
    QUALIFY size_id = max(size_id) OVER (PARTITION BY store_id, valid_from)
), believed AS (
    FROM entered
    WHERE size_sqm > 0
    WINDOW in_time AS (PARTITION BY store_id ORDER BY valid_from)
    QUALIFY (size_sqm >= 5 * lead(size_sqm::BIGINT) OVER in_time) IS NOT TRUE
), days AS (
    SELECT store_id, period_start, gmv, kpi_value AS reported_value,
           target_status AS reported_status, format,
           if(size_sqm > 0, size_sqm, NULL) AS master_size,
           period_start + unnest(range(7))::INT AS day
    FROM ${kpi_gmv_per_sqm} JOIN stores USING (store_id)
), sized AS (
    SELECT *, (SELECT arg_max(size_sqm, valid_from) FROM believed
               WHERE believed.store_id = days.store_id AND valid_from <= day) AS recorded
    FROM days
), weeks AS (
    SELECT store_id, period_start, gmv, reported_value, reported_status, format,
           count(recorded) AS recorded_days,
           if(count(coalesce(recorded, master_size)) = 7,
              sum(coalesce(recorded, master_size)), NULL) AS sqm_days
    FROM sized
    GROUP BY store_id, period_start, gmv, reported_value, reported_status, format
), restated AS (
    SELECT *, (gmv * 700)::HUGEINT / (sqm_days * 100) AS kpi_value FROM weeks
)
SELECT store_id, period_start, gmv, reported_value, reported_status, recorded_days,
       sqm_days / 7 AS mean_size_sqm,
       quantile_cont(kpi_value, 0.25) OVER (PARTITION BY format, period_start) AS format_p25,
       kpi_value,
       CASE kpi_value > format_p25 WHEN true THEN 'MET' WHEN false THEN 'MISSED' END
           AS target_status
FROM restated
