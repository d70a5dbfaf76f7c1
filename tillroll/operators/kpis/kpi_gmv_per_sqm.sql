-- Weekly sales per square metre, from each store's first selling week to its last.
WITH sales AS (
    SELECT store_id, date_trunc('week', transaction_date)::DATE AS period_start, total_amount
    FROM ${valid_sales}
), calendar AS (
    SELECT store_id,
           unnest(generate_series(min(period_start), max(period_start), INTERVAL 7 DAY))::DATE
               AS period_start
    FROM sales
    GROUP BY store_id
), weeks AS (
    SELECT store_id, period_start, format, coalesce(sum(total_amount), 0) AS gmv,
           (gmv * 100)::HUGEINT / (nullif(size_sqm, 0)::BIGINT * 100) AS kpi_value
    FROM calendar JOIN stores USING (store_id) LEFT JOIN sales USING (store_id, period_start)
    GROUP BY store_id, period_start, format, size_sqm
)
SELECT store_id, period_start, gmv,
       quantile_cont(kpi_value, 0.25) OVER (PARTITION BY format, period_start) AS format_p25,
       kpi_value,
       CASE kpi_value > format_p25 WHEN true THEN 'MET' WHEN false THEN 'MISSED' END
           AS target_status,
       (2 * kpi_value < lag(kpi_value) OVER (PARTITION BY store_id ORDER BY period_start)) IS TRUE
           AS data_alert
FROM weeks
