-- Weekly share of each store's active items with an empty day of a gap in that week.
WITH active AS (
    SELECT store_id, item_id,
           unnest(generate_series(date_trunc('week', min(day)), max(day), INTERVAL 7 DAY))::DATE
               AS period_start
    FROM ${daily_item_sales}
    GROUP BY store_id, item_id
), missing AS (
    SELECT DISTINCT store_id, item_id, true AS is_out,
           unnest(generate_series(date_trunc('week', gap_start + 1), gap_end - 1, INTERVAL 7 DAY))
               ::DATE AS period_start
    FROM ${sales_gaps}
), weeks AS (
    SELECT store_id, period_start, count(*) AS active_pairs, count(is_out) AS out_pairs
    FROM active LEFT JOIN missing USING (store_id, item_id, period_start)
    GROUP BY ALL
)
SELECT this.*, 100 * this.out_pairs / this.active_pairs AS kpi_value,
       CASE WHEN kpi_value < 2 THEN 'MET' WHEN kpi_value > 5 THEN 'CRITICAL' ELSE 'MISSED' END
           AS target_status,
       (2 * (this.out_pairs * earlier.active_pairs - earlier.out_pairs * this.active_pairs)
           > this.active_pairs * earlier.active_pairs) IS TRUE AS data_alert
FROM weeks this
LEFT JOIN weeks earlier
  ON earlier.store_id = this.store_id AND earlier.period_start = this.period_start - 7
